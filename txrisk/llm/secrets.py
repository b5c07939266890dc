"""Secrets in text: known formats, and strings that look random.

Known formats are found by pattern. Other keys are found by what they have in
common: every symbol is equally likely and independent of the one before. Each
long string of mixed characters is tested for that within its inferred encoding.
Strings that fail are ordinary text (names, paths, slugs) and are cleared; the
share of real random keys among the cleared ones is held below a set rate over
the whole corpus, with more say for longer strings, whose tests are stronger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.plans.workspace import materialize

# Kind, pattern, group whose length counts, least length.
FORMATS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
# These find the same matches as the pattern and least length above, without stopping at short runs.
LONG_RUN = {"hex": r"[0-9a-f]{24,}", "access": r"AKIA[A-Z0-9]{16,}"}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# All but assignments lie in a stretch of 20 characters without white space, which most texts lack.
STRETCH = r"[^\x00-\x20]{20}"
ONE_CASE = "^([0-9A-Z]+|[0-9a-z]+)$"
# Symbols of a string and its encoding's alphabet, smallest first; strings of one case are compared in capitals.
ENCODINGS = [
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("^[0-9A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
MISS_RATE = 0.01
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _matches(text: Column, possible: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches with their positions in code points, end exclusive; none where not ``possible``.

    The text between matches gives the positions: a match starts after all
    earlier matches and gaps.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The gap after the last match is paired with a null, which makes no span.
    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    spans = F.aggregate(pairs, start, step, lambda state: F.filter(state["spans"], lambda s: s["value"].isNotNull()))
    return F.when(possible & text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda span: F.length(F.regexp_extract(span["value"], pattern, group)) >= least


def known_formats(text: Column, stretch: Column) -> Column:
    """Spans of all known formats in order of start, then kind. ``stretch``: whether STRETCH occurs."""
    assigns = text.contains("=") | text.contains(":")
    spans = []
    for rank, (kind, pattern, group, least) in enumerate(FORMATS):
        found = _matches(text, assigns if kind == "assign" else stretch, LONG_RUN.get(kind, pattern), kind, rank)
        spans.append(F.filter(found, _long_enough(pattern, group, least)))
    return F.array_sort(F.concat(*spans))


def _normal_tail(z: Column) -> Column:
    """Share of a normal distribution above z, to about 0.0002."""
    bounded = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * bounded * bounded * bounded))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def randomness(value: Column) -> Column:
    """P-value of "this string is random in its encoding"; null where no encoding mixes letters and digits.

    Combines three tests: the number of pairs of equal symbols for equal use of
    the alphabet, the number of runs above and below its middle, and the
    correlation of neighbours.
    """
    plain = F.when(value.rlike(ONE_CASE), F.upper(value)).otherwise(F.translate(value, "-_", "+/"))

    def with_alphabet(plain: Column) -> Column:
        alphabet = F.coalesce(*(F.when(plain.rlike(pattern), F.lit(symbols)) for pattern, symbols in ENCODINGS))
        return _once(alphabet, lambda alphabet: _combined_tests(plain, alphabet))

    return F.when(value.rlike("[0-9]") & value.rlike("[A-Za-z]"), _once(plain, with_alphabet))


def _combined_tests(plain: Column, alphabet: Column) -> Column:
    n = F.length(plain).cast("double")
    size = F.length(alphabet).cast("double")
    symbols = F.split(plain, "")

    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda sum_, c: sum_ + F.pow(n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2.0)))
    # The number of equal pairs is about gamma distributed; Wilson and Hilferty's cube root makes that normal.
    mean = n * (n - 1) / 2 / size
    variance = mean * (1 - 1 / size)
    shape = 4 * variance / F.pow(1 + 2 * (n - 3) / size, F.lit(2.0))
    excess = ((squares - n) / 2 - 0.5 - mean) / F.sqrt(variance * shape)
    uniform = _normal_tail((F.cbrt(F.greatest(1 + excess, F.lit(0.0))) - 1 + 1 / (9 * shape)) * 3 * F.sqrt(shape))

    def of_neighbours(places: Column) -> Column:
        pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0)))
        runs = _normal_tail(((n - 1) / 2 - changes - 0.5) / (F.sqrt(n - 1) / 2))
        products = F.aggregate(pairs, F.lit(0.0), lambda sum_, p: sum_ + p["a"] * p["b"])
        return F.array(runs, _normal_tail(12 * products / F.sqrt(n - 1)))

    places = F.transform(symbols, lambda c: (F.instr(alphabet, c) - (size + 1) / 2) / size)
    tests = F.concat(F.array(uniform), _once(places, of_neighbours))
    # Fisher's method in Brown's form: runs and neighbours tell much the same, so minus the log
    # of the product is three quarters of a chi-squared of four degrees, not half of one of six.
    half = F.aggregate(tests, F.lit(0.0), lambda sum_, p: sum_ - F.log(F.greatest(p, F.lit(1e-12))) / 1.5)
    return _once(half, lambda half: F.exp(-half) * (1 + half))


def clearing_level(candidates: DataFrame, miss_rate: float = MISS_RATE) -> float:
    """The largest p-value, over a string's weight, at which strings are cleared as ordinary.

    Benjamini and Hochberg's rule on a grid of tenths of powers of ten, over the
    columns ``p`` and ``length``. A string's weight is its length over the mean length.
    """
    mean = candidates.agg(F.avg("length")).first()[0]
    if mean is None:
        return 0.0
    weighted = F.greatest(F.col("p") * mean / F.col("length"), F.lit(1e-30))
    step = F.greatest(F.floor(-10 * F.log10(weighted)), F.lit(0))
    grid = candidates.groupBy(step.alias("step")).agg(F.count("*").alias("n"))
    smaller = Window.orderBy(F.desc("step"))
    rules = grid.select(F.pow(F.lit(10.0), -F.col("step") / 10).alias("level"), F.sum("n").over(smaller).alias("cleared"), F.sum("n").over(Window.partitionBy()).alias("all"))
    level = rules.where(F.col("level") * F.col("all") <= miss_rate * F.col("cleared")).agg(F.max("level")).first()[0]
    return (level or 0.0) / mean


def find_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", miss_rate: float = MISS_RATE) -> DataFrame:
    """One row per document: ``base`` (known formats) and ``added`` (random strings outside them).

    Both are arrays of spans (start, rank, kind, end, value), positions in code
    points. A null text counts as empty. Repeated rows are judged one by one.
    """
    text, stretch = F.col("text"), F.col("stretch")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("stretch", F.col("text").rlike(STRETCH))
    found = texts.select(
        F.col("id").alias(id_col),
        known_formats(text, stretch).alias("base"),
        _matches(text, stretch, CANDIDATE, "random", len(FORMATS)).alias("long"),
    )
    outside = F.filter("long", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    tested = F.transform(outside, lambda s: F.struct(s.alias("span"), randomness(s["value"]).alias("p")))
    found = materialize(spark, found.select(id_col, "base", F.filter(tested, lambda t: t["p"].isNotNull()).alias("tested")), "secrets", "found")

    candidates = found.select(F.explode("tested").alias("t")).select("t.p", F.length("t.span.value").alias("length"))
    level = clearing_level(candidates, miss_rate)
    kept = F.filter("tested", lambda t: t["p"] > level * F.length(t["span"]["value"]))
    return found.select(id_col, "base", F.transform(kept, lambda t: t["span"]).alias("added"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = find_secrets(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind, *_ in FORMATS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
