"""Jobs over the landing folder: scans, parses, loads, uploads, audit and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import file_loads as fl
from pricetide.sources import landing as ld
from pricetide.sources import tables


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.file_lines(spark, base_dir)


def source_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed file classified by name as long format, wide format or unsupported."""
    return ld.detect_sources(tables.landing_files(spark, base_dir))


def bls_file_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long-format files a load reads, in read order, with data line counts.

    An empty match is not an error: the result is simply empty.
    """
    return ld.long_file_scan(_lines(spark, base_dir))


def bls_tsv_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return ld.parse_long(_lines(spark, base_dir))


def drop_annual_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.drop_annual_average(ld.parse_long(_lines(spark, base_dir)))


def drop_missing_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.drop_missing_value(ld.parse_long(_lines(spark, base_dir)))


def imf_wide_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ld.imf_wide_scan(_lines(spark, base_dir))


def imf_month_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ld.imf_month_columns(_lines(spark, base_dir))


def bls_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.bls_file_load(_lines(spark, base_dir), tables.catalog(spark, base_dir))


def imf_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.imf_file_load(_lines(spark, base_dir), tables.catalog(spark, base_dir))


def file_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-series load events of every landed long and wide file."""
    return bls_file_load(spark, base_dir).unionByName(imf_file_load(spark, base_dir))


def imf_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = fl.upload_requests(tables.landing_files(spark, base_dir), tables.catalog(spark, base_dir))
    return fl.first_wide_match(_lines(spark, base_dir), requests).select(
        "file_name", "chosen_category", F.col("line_no").cast("int")
    )


def category_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.category_ingest(_lines(spark, base_dir), tables.landing_files(spark, base_dir), tables.catalog(spark, base_dir))


def upload_category_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.upload_category_load(
        _lines(spark, base_dir), tables.landing_files(spark, base_dir), tables.catalog(spark, base_dir)
    )


def unmapped_series_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which publisher series do loads drop because the catalog lacks them, and how much would each add?"""
    return fl.unmapped_series(_lines(spark, base_dir), tables.catalog(spark, base_dir))


def file_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.file_load_audit(_lines(spark, base_dir), tables.landing_files(spark, base_dir), tables.catalog(spark, base_dir))


def event_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-load events as keyed JSON messages for the two topics, in key order."""
    return fl.keyed_for_publish(fl.to_messages(file_events(spark, base_dir)))


def consumed_file_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleanup plan of the landing folder: delete long-format files once loaded, keep the rest."""
    landing = tables.landing_files(spark, base_dir)
    action = F.when(ld.is_long_name(F.col("file_name")), F.lit("delete")).otherwise(F.lit("keep"))
    return landing.select("file_name", action.alias("action"))


def landing_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events from each landed file, read as a stream of landed files; the union of both loads."""
    from pricetide.session import new_work_dir
    from pricetide.streaming.landing import LandingLoad, landing_stream

    load = LandingLoad(spark, new_work_dir(spark, "landing_stream_load"), _lines(spark, base_dir), tables.catalog(spark, base_dir))
    load.run(landing_stream(spark, tables.stream_path(base_dir, tables.LANDING)))
    return load.events()
