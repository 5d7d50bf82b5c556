"""Jobs over the event stream and the stored observation history.

Each job takes a session and a table folder and returns a DataFrame; none
collects data to the driver except one-row bounds. They share one plan:

    messages -> validate -> normalize -> stamp -> upsert -> latest -> metrics
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_ymd
from pricetide.operators import catalog as cat
from pricetide.operators import history as hist
from pricetide.operators import metrics as met
from pricetide.operators import publishers as pub
from pricetide.operators import reports as rep
from pricetide.operators import vintages as vin
from pricetide.operators.normalize import (
    as_observations,
    history_bounds,
    normalize,
    stamp,
    subscribed,
)
from pricetide.operators.validation import (
    InvalidEventError,
    classify_messages,
    first_rejected,
    quarantine,
    recheck,
    reject_reason_summary,
    valid_events,
)
from pricetide.plans.closing import close_months
from pricetide.session import new_work_dir, written
from pricetide.sources import tables
from pricetide.sources.events import ARRIVAL_ORDER, POSITION, decode_events, distinct_messages

HEADLINE = "headline"


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The subscribed topics' messages, redeliveries included."""
    return subscribed(tables.price_events(spark, base_dir))


def of_series(rows: DataFrame, series: DataFrame | None) -> DataFrame:
    return rows.join(series, "normalized_series", "left_semi") if series else rows


def stamped_events(spark: SparkSession, base_dir: str, sent: DataFrame | None = None) -> DataFrame:
    """Valid events, normalized and stamped after the stored history; those among ``sent`` if given."""
    base_seq, not_before = history_bounds(tables.stored_history(spark, base_dir))
    return stamp(normalize(valid_events(sent or messages(spark, base_dir))), base_seq, not_before)


def observations(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    """The stored history with every valid event merged in by record hash; of one category's series if given."""
    series = cat.category_series(tables.catalog(spark, base_dir), category).select("normalized_series") if category else None
    stored, events = tables.stored_history(spark, base_dir), as_observations(stamped_events(spark, base_dir))
    return hist.upsert(of_series(stored, series), of_series(events, series))


def merged(spark: SparkSession, base_dir: str, valid: DataFrame) -> DataFrame:
    """The stored history with ``valid`` events, already checked, merged in by record hash."""
    stored = tables.stored_history(spark, base_dir)
    return hist.upsert(stored, as_observations(stamp(normalize(valid), *history_bounds(stored))))


def latest(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    return hist.latest_revision(observations(spark, base_dir, category))


def derived(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    return met.derive_metrics(latest(spark, base_dir, category))


# --- stream decoding and validation ---------------------------------------


def event_stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct message whose payload is a JSON object, fields as text."""
    return decode_events(messages(spark, base_dir))


def event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rejected message with the first rule it breaks."""
    return written(quarantine(messages(spark, base_dir)), "event_quarantine")


def reject_reason_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reject_reason_summary(quarantine(messages(spark, base_dir)))


def normalize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per valid message: cleaned labels, parsed date and numbers, record hash."""
    return normalize(valid_events(distinct_messages(messages(spark, base_dir))))


def arrival_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival number and creation time of every distinct message."""
    base_seq, not_before = history_bounds(tables.stored_history(spark, base_dir))
    positions = messages(spark, base_dir).select(*POSITION).distinct()
    return stamp(positions, base_seq, not_before)


def strict_event_load(spark: SparkSession, base_dir: str, raise_on_reject: bool = False) -> DataFrame:
    """The observation table after a load that stops at the first invalid message.

    Messages that arrived before it are loaded, it and later ones are not. The stop is
    logged as an error with the message's position and the rule it breaks; with
    ``raise_on_reject`` it is raised as an :class:`InvalidEventError` once the tables are written.
    """
    sent = messages(spark, base_dir)
    stop = first_rejected(classify_messages(sent).where(F.col("reason").isNotNull())).first()
    if stop:
        at = (F.lit(stop[name]).cast(sent.schema[name].dataType).alias(name) for name in ARRIVAL_ORDER)
        sent = sent.where(F.struct(*ARRIVAL_ORDER) < F.struct(*at))
    written(raw_events(sent), "strict_event_load_raw")
    merged = hist.upsert(tables.stored_history(spark, base_dir), as_observations(stamped_events(spark, base_dir, sent)))
    table = written(merged, "strict_event_load")
    if stop:
        said = f"load stopped at invalid message {stop.asDict()}"
        if raise_on_reject:
            raise InvalidEventError(said)
        logging.getLogger(__name__).error(said)
    return table


def publish_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: delay between the producer's stamp and the broker time.

    Stamps are ISO-8601 times with an offset; seconds are optional. Others are left out.
    """
    decoded = decode_events(messages(spark, base_dir))
    has_offset = F.col("ingested_at").rlike(r"(Z|[+-]\d\d(:?\d\d)?)$")
    stamped = F.when(has_offset, F.try_to_timestamp(F.col("ingested_at"), F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX][XX][X]")))
    lag = (F.unix_micros("published_at") - F.unix_micros(stamped)) / F.lit(1e6)
    rows = decoded.select("topic", lag.alias("lag")).where(F.col("lag").isNotNull())
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag").alias("min_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("avg_lag_seconds"),
    )


# --- the history ------------------------------------------------------------


def as_archived(valid: DataFrame) -> DataFrame:
    """Valid events as the raw archive keeps them: labels as sent, with the parsed date and four-place value."""
    return valid.select(
        *POSITION,
        "source",
        "source_series_id",
        "category",
        "payload",
        parse_ymd(F.col("date")).alias("date"),
        F.col("value").try_cast("double").try_cast("decimal(12,4)").alias("value"),
    )


def raw_events(sent: DataFrame) -> DataFrame:
    """Of the valid messages, the first one per source, id as sent, date and four-place value."""
    return hist.raw_archive(stamp(as_archived(valid_events(sent)), 0))


def raw_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw archive: the first event per source, id as sent, date and four-place value."""
    return written(raw_events(messages(spark, base_dir)), "raw_archive_load")


def observation_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observation table: stored history merged with every valid event by record hash."""
    return written(observations(spark, base_dir), "observation_upsert")


def latest_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest(spark, base_dir)


def metrics_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The derived table rebuilt over every series and source."""
    return written(derived(spark, base_dir).withColumn("created_at", F.current_timestamp()), "metrics_refresh").drop("created_at")


def stored_version_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.stored_version_count(observations(spark, base_dir))


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.revision_history(observations(spark, base_dir))


def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observation table after rejected messages were validated again under today's catalog.

    Their source is cleaned first, and a missing category or series is looked up by the
    publisher's id. Messages that now pass arrive after the whole history and join the raw
    archive; the others stay in quarantine with the reason that now holds.
    """
    sent = written(classify_messages(messages(spark, base_dir)), "quarantine_replay_messages")
    rejected, valid = distinct_messages(sent.where(F.col("reason").isNotNull())), sent.where(F.col("reason").isNull())
    checked = written(recheck(rejected, tables.catalog(spark, base_dir)), "quarantine_replay_checked")
    passing = checked.where(F.col("reason").isNull())
    written(checked.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "payload"), "quarantine_replay_rest")

    known = written(merged(spark, base_dir, valid), "quarantine_replay_history")
    base_seq, not_before = history_bounds(known)
    archived = stamp(as_archived(valid), 0).unionByName(stamp(as_archived(passing), base_seq))
    written(hist.raw_archive(archived), "quarantine_replay_raw")
    return written(hist.upsert(known, as_observations(stamp(normalize(passing), base_seq, not_before))), "quarantine_replay")


def monthly_close(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """What did each month's events change in the history and its metrics?

    Closes all months on top of the stored history, oldest first. A run that failed is
    taken up again with the same ``root``.
    """
    events = valid_events(messages(spark, base_dir))
    return close_months(spark, root or new_work_dir(spark, "monthly_close"), tables.stored_history(spark, base_dir), events).report()


def arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row and valid event with its place in the arrival order and the time it came in."""
    stored = tables.stored_history(spark, base_dir)
    base_seq, _ = history_bounds(stored)
    events = stamp(normalize(valid_events(messages(spark, base_dir)), keep=[*POSITION, "published_at"]), base_seq)
    return stored.withColumn("arrived_at", F.col("created_at")).select(*vin.ARRIVAL_COLUMNS).unionByName(
        events.withColumn("arrived_at", F.col("published_at")).select(*vin.ARRIVAL_COLUMNS)
    )


def revision_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many months after the observation month do each publisher's revisions arrive?"""
    return vin.revision_lag_profile(arrivals(spark, base_dir))


def vintage_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """What did each series' latest value and yearly change read at every past quarter start?"""
    merged = written(vin.by_first_vintage(arrivals(spark, base_dir)), "vintage_snapshots")
    return vin.vintage_snapshots(merged, F.lit(merged.agg(F.max("known")).first()[0]).cast("date"))


def replay_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid message classed as new point, revision, repeat or sub-4-decimal change."""
    stored = tables.stored_history(spark, base_dir)
    base_seq, not_before = history_bounds(stored)
    events = stamp(normalize(valid_events(messages(spark, base_dir))), base_seq, not_before)
    # Parsed once for all comparisons. Redelivered copies go when only the narrow columns are left.
    arrived = written(events.select(*POSITION, "record_hash", *hist.POINT, "value", "ingest_seq").distinct(), "replay_classification")
    return hist.replay_classes(stored, arrived)


def approx_distinct_points(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct points and versions per source (HyperLogLog++ sketches)."""
    cols = ["source", "normalized_series", "date", "record_hash"]
    rows = tables.stored_history(spark, base_dir).select(*cols).unionByName(
        normalize(valid_events(messages(spark, base_dir))).select(*cols)
    )
    point = F.concat_ws("|", "normalized_series", F.date_format("date", "yyyy-MM-dd"))
    return rows.groupBy("source").agg(
        F.approx_count_distinct(point, rsd).cast("double").alias("points"),
        F.approx_count_distinct("record_hash", rsd).cast("double").alias("versions"),
    )


# --- metrics and reports ----------------------------------------------------


def pct_change_lag_n(spark: SparkSession, base_dir: str, n: int = 6, width: int = 6) -> DataFrame:
    return met.pct_change_lag_n(latest(spark, base_dir), n, width)


def rebase_index(spark: SparkSession, base_dir: str, base_year: int = 2015) -> DataFrame:
    return met.rebase_index(latest(spark, base_dir), base_year)


def month_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return met.month_coverage_gaps(latest(spark, base_dir))


def series_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    lt = latest(spark, base_dir)
    return met.series_latest_snapshot(lt, met.derive_metrics(lt))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    return met.source_divergence(derived(spark, base_dir))


def series_month_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both publishers' latest value and yearly change per catalog series and month.

    The same rows go to ``out_dir`` as CSV with a header, sorted by category and date.
    """
    matrix = written(pub.series_month_matrix(latest(spark, base_dir), tables.catalog(spark, base_dir)), "series_month_matrix")
    rep.write_csv(matrix.orderBy("category", "date"), out_dir or new_work_dir(spark, "series_month_matrix_csv"))
    return matrix


def spliced_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long index per series from both publishers."""
    return pub.spliced_index(latest(spark, base_dir))


def approx_yoy_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return met.approx_yoy_quantiles(derived(spark, base_dir))


def source_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.source_summary(latest(spark, base_dir), tables.catalog(spark, base_dir))


def inflation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.inflation_report(derived(spark, base_dir), tables.catalog(spark, base_dir))


def top_yoy_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.top_yoy_per_series(derived(spark, base_dir), tables.catalog(spark, base_dir))


def end_to_end_top_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ten months had the highest yearly inflation for each catalog series.

    Raw events and stored history in, top periods out: validate, normalize,
    merge versions, keep the latest, derive metrics, rank.
    """
    return top_yoy_per_series(spark, base_dir)


def top_yoy_one_series(spark: SparkSession, base_dir: str, category: str = HEADLINE) -> DataFrame:
    catalog = tables.catalog(spark, base_dir)
    return rep.top_yoy_one_series(rep.top_yoy_per_series(derived(spark, base_dir, category), catalog), catalog, category)


def top_yoy_bars(spark: SparkSession, base_dir: str, category: str = HEADLINE) -> DataFrame:
    return rep.top_yoy_bars(top_yoy_one_series(spark, base_dir, category))


def index_series(spark: SparkSession, base_dir: str, category: str = HEADLINE) -> DataFrame:
    return rep.index_series(latest(spark, base_dir, category), tables.catalog(spark, base_dir), category)


def yoy_series(spark: SparkSession, base_dir: str, category: str = HEADLINE) -> DataFrame:
    return rep.yoy_series(derived(spark, base_dir, category), tables.catalog(spark, base_dir), category)


def category_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.category_leaderboard(series_latest_snapshot(spark, base_dir), tables.catalog(spark, base_dir))


def catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.catalog_coverage(tables.catalog(spark, base_dir), latest(spark, base_dir))


def series_catalog_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.series_lookup(tables.catalog(spark, base_dir))


def revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points whose latest value or metrics changed once the events were applied."""
    stored = tables.stored_history(spark, base_dir)
    before_latest = hist.latest_revision(stored)
    after_latest = latest(spark, base_dir)
    point = ["source", "normalized_series", "date"]
    metric_cols = ["pct_change_1m", "pct_change_12m", "rolling_avg_3m"]

    def side(lt: DataFrame, suffix: str) -> DataFrame:
        m = met.derive_metrics(lt)
        joined = lt.select(*point, "value").join(m, point)
        return joined.select(*point, *[F.col(c).alias(f"{c}_{suffix}") for c in ["value", *metric_cols]])

    both = side(after_latest, "after").join(side(before_latest, "before"), point, "left")
    changed = F.col("value_before").isNull()
    for c in ["value", *metric_cols]:
        changed = changed | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return both.where(changed).select(
        *point, "value_before", "value_after", "pct_change_12m_before", "pct_change_12m_after"
    )


def table_constraint_check(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    from pricetide.operators.quality import constraint_violations

    return constraint_violations(tables.stored_history(spark, base_dir), strict=strict)
