"""Personal data in text: fixed patterns, and identifiers found by their context.

Four kinds are found by their form. They are also the seeds of a bootstrapping
search: the words before known identifiers become patterns, patterns are scored
by how often what they introduce is known, and whatever good patterns introduce
becomes known in turn. All steps are Spark SQL expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm.tables import materialize, read_table

# The possessive quantifiers and the looks behind change no match; they keep
# long runs of digits or letters from costing more than one pass.
_ADDRESS = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_ADDRESS}])|\G)[{_ADDRESS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word of at least six characters with a digit in it may be an identifier.
CANDIDATE = r"(?<!\S)(?=[^\s0-9]*+[0-9])\S{6,}+"
#: A pattern is trusted if it introduced so many known identifiers, and if they
#: are this share of all candidates it introduced.
MIN_SUPPORT, MIN_PRECISION = 20, 0.8
ROUNDS = 3
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}\z")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str) -> Column:
    """All matches with their places: array of (start, end, value, before).

    ``before`` is the text between the previous match and this one. Places count
    characters. Splitting at the pattern gives the gaps, so the places are sums
    of lengths.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.arrays_zip(found.alias("value"), gaps.alias("before"))
    none = F.array().cast(_SPANS)

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _spans_of(text: Column, kind: str) -> Column:
    """The valid matches of one kind."""
    rank = list(PATTERNS).index(kind)
    valid = F.filter(located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then by kind."""
    ordered = F.array_sort(spans)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _trusted_identifiers(seen: DataFrame) -> DataFrame:
    """Identifiers reached from the seeds. ``seen``: pattern, instance, known (0 or 1), times."""
    known = seen.groupBy("instance").agg(F.max("known").alias("known"))
    graph = seen.select("pattern", "instance", "times")
    for _ in range(ROUNDS):
        state = graph.join(known, "instance")
        patterns = state.groupBy("pattern").agg(F.sum(F.col("times") * F.col("known")).alias("hits"), F.sum("times").alias("all"))
        good = patterns.filter((F.col("hits") >= MIN_SUPPORT) & (F.col("hits") >= MIN_PRECISION * F.col("all"))).select("pattern", F.lit(1).alias("good"))
        reached = state.join(good, "pattern", "left").groupBy("instance").agg(F.greatest(F.max("known"), F.coalesce(F.max("good"), F.lit(0))).alias("known"))
        known = materialize(reached, "personal-data")
    return known.filter("known = 1").select("instance")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns per input
    row doc_id, the array ``base`` of spans (start, rank, end, kind) found by
    form and the array ``more`` of identifiers found by context (kind "id").
    Null and empty texts have no spans; repeated rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = [_spans_of(text, kind) for kind in PATTERNS]
    candidates = F.transform(located(text, CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("instance"),
        F.xxhash64(F.lower(F.substring_index(F.rtrim(s["before"]), " ", -1))).alias("pattern")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.concat(*spans).alias("base"), candidates.alias("candidates"))
    rows = materialize(rows, "personal-data")

    overlap = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (b["end"] > F.col("c.start")))
    seen = rows.select("row", "base", F.explode("candidates").alias("c")).select("row", "c.*", overlap.cast("int").alias("known"))
    graph = seen.groupBy("pattern", "instance").agg(F.max("known").alias("known"), F.count("*").alias("times"))
    found = seen.filter("known = 0").join(_trusted_identifiers(materialize(graph, "personal-data")), "instance")
    more = found.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(PATTERNS)).alias("rank"), "end", F.lit("id").alias("kind"))).alias("more"))
    return rows.join(more, "row", "left").select("doc_id", "base", F.coalesce("more", F.slice("base", 1, 0)).alias("more"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole documents table: counts by kind, a digest of the spans found by form, and all spans."""
    found = personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(_count_of, PATTERNS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "more")).alias("spans"))
