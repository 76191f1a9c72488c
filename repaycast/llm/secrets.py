"""Secrets in texts, and credentials whose parts are spread over a passage.

Some secrets show themselves: assignments to telling names, access keys, long hexadecimal strings. A random-looking
string alone does not. It is reported only if the passage around it also holds a part that completes it: an access
identifier, a login name or the address of a service. Login names and addresses are reported near such a string or an
assigned secret. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repaycast.llm.common import read_corpus

#: Kinds that count on their own, in order, with their patterns.
OPEN_KINDS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
#: Parts that count only near a part that completes them. They have any length; runs that give nothing back keep the
#: search linear.
PART_KINDS = {
    "opaque": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*+[0-9])(?=[0-9a-z+/]*+[A-Z])(?=[0-9A-Z+/]*+[a-z])"
              r"[A-Za-z0-9+/]{24,}+={0,2}(?![A-Za-z0-9+/=_-])",
    "login": r"(?i:(?<![A-Za-z0-9])(?:user(?:_?name|_?id)?|login|client_?id|account(?:_?id)?|access_?key_?id))"
             r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.+-]{3,}+""",
    "endpoint": r"(?i:\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://)[A-Za-z0-9._~:@/?&=%+-]{4,}+",
}
KINDS = (*OPEN_KINDS, *PART_KINDS)
#: Parts complete each other if at most this many characters lie between them.
SCOPE = 400


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern, each with the length of the text before it since the last match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # A text falls apart at its matches; the pieces between them give their places.
    between = F.transform(F.split(text, pattern, -1), F.length)
    long_enough = lambda m: (F.length(F.regexp_extract(m, pattern, 1)) >= 8) if kind == "assign" else F.lit(True)
    return F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(KINDS.index(kind)).alias("rank"), i.alias("place"),
        F.get(between, i).alias("gap"), F.length(m).alias("size"), long_enough(m).alias("counts")))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The secrets of each document.

    Returns one row per input row, in any order: ``doc_id``, ``text_hash`` (XXH64 of the text, which tells apart rows
    that share an id) and ``found``, an array of ``start``, ``rank``, ``end``, ``kind`` in order of place. Offsets are
    code points, ends exclusive; matches of one kind do not overlap, those of different kinds may. A null text counts
    as empty. Other columns are ignored.

    The text is read once, in place; only matches are shuffled, by document. Each part is compared with the
    nearest ones before and behind it, so no pairs are formed however many parts a passage holds.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.flatten(F.array(*[_matches(text, p, k) for k, p in (OPEN_KINDS | PART_KINDS).items()]))
    # Rows are numbered before they are exploded, so that all matches of a row carry its number.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64(text).alias("text_hash"),
                           every.alias("matches"))
    rows = numbered.select("row", "doc_id", "text_hash", F.explode_outer("matches").alias("m")).select(
        "row", "doc_id", "text_hash", "m.*")
    in_order = Window.partitionBy("row", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order))
              .withColumn("start", F.col("end") - F.col("size")).where("kind IS NULL OR counts"))
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    # A long part can reach further than a later one, so the furthest end counts.
    near = lambda part: F.coalesce(F.max(F.when(part, F.col("end"))).over(before) >= F.col("start") - scope, F.lit(False)) | (
        F.coalesce(F.min(F.when(part, F.col("start"))).over(behind) <= F.col("end") + scope, F.lit(False)))
    opaque = F.col("kind") == "opaque"
    secret = F.col("kind").isin("assign", "opaque")
    other = F.col("kind").isin("access", "login", "endpoint")
    linked = (placed.withColumn("near_secret", near(secret)).withColumn("near_other", near(other))
              .withColumn("kept", F.when(opaque, F.col("near_other"))
                          .when(F.col("kind").isin("login", "endpoint"), F.col("near_secret"))
                          .otherwise(F.col("kind").isNotNull())))
    found = F.collect_list(F.when(F.col("kept"), F.struct("start", "rank", "end", "kind")))
    return (linked.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"),
                                      F.array_sort(found).alias("found")).drop("row"))


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mark``; all rows and columns stay, and texts without secrets are unchanged."""
    known = find_secrets(docs).where(F.size("found") > 0)
    # Overlapping matches are cut as one: a match starts a new cut only behind all earlier ones.
    start = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    merge = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1),
                 F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                  F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(start(s))))
    cuts = F.aggregate("found", F.expr("CAST(array() AS array<struct<start:bigint,end:bigint>>)"), merge)
    known = known.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), cuts.alias("_cuts"))
    known = known.dropDuplicates(["_id", "_hash"])
    joined = docs.join(known, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash")), "left")
    end_before = lambda i: F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(0))
    kept = F.transform("_cuts", lambda c, i: F.substr("text", (end_before(i) + 1).cast("int"),
                                                      (c["start"] - end_before(i)).cast("int")))
    tail = F.substr("text", (F.element_at("_cuts", -1)["end"] + 1).cast("int"))
    masked = F.array_join(F.concat(kept, F.array(tail)), mark)
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document of the corpus."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"))
    is_open = lambda s: s["rank"] < len(OPEN_KINDS)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in OPEN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("found", is_open)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
