"""Allow and block rules for urls, by host and path prefix.

A rule's reversed host and path make a key under which everything it covers is one
interval of sorted keys. Each url has such a key for its host and every parent domain.
Rules and url keys are sorted together and swept once: the last rule passed carries the
stack of rules that are open there, and the innermost one that still holds covers the url.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.storage import stored
from pricetide.llm.sweep import carry_forward

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.concat_ws(".", F.reverse(F.split(host, r"\.", -1)))


def _open_rules(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules open there: itself and those whose path begins its path."""
    own = (
        rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("host", F.translate("host", _UPPER, _LOWER))
    )
    outer = own.select("host", F.col("path").alias("start"), F.struct(F.length("path").alias("depth"), "host", "path", "verdict").alias("rule"))
    starts = own.withColumn("start", F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))))
    return starts.join(outer, ["host", "start"]).groupBy("host", "path").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the deciding ``rule`` (null without one) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule covers its host and all
    subdomains where the url's path begins with the rule's; the longest one decides, and
    among equally long ones that of the longer host. Of two verdicts for one rule the
    later in the alphabet counts. Urls without a rule get ``default``. Repeated rows are
    judged each.
    """
    urls = stored(
        pages.select(pages[id_column].alias("id"), url_host(pages[url_column]).alias("host"), url_path(pages[url_column]).alias("path")).withColumn("row", F.monotonically_increasing_id()),
        "urls",
    )
    labels = F.split("host", r"\.", -1)
    levels = urls.select("row", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, n, F.size(labels))))).alias("host"))
    keys = levels.select("row", "path", "host", F.concat(_reversed_host(F.col("host")), F.lit("\0"), F.col("path")).alias("key"))
    opened = _open_rules(rules).select(F.lit(-1).cast("long").alias("row"), "path", "host", F.concat(_reversed_host(F.col("host")), F.lit("\0"), F.col("path")).alias("key"), "stack")
    swept = carry_forward(opened.unionByName(keys, allowMissingColumns=True), ["key", "row"], "stack", "open")
    covering = F.filter("open", lambda r: (r["host"] == F.col("host")) & F.startswith(F.col("path"), r["path"]))
    found = (
        swept.where("row >= 0").select("row", F.get(covering, F.lit(0)).alias("rule")).where("rule IS NOT NULL")
        .groupBy("row").agg(F.max(F.struct((F.length("rule.host") + F.length("rule.path")).alias("size"), F.length("rule.host").alias("breadth"), "rule")).alias("best"))
        .select("row", F.concat("best.rule.host", "best.rule.path").alias("rule"), F.col("best.rule.verdict").alias("verdict"))
    )
    return urls.join(found, "row", "left").select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
