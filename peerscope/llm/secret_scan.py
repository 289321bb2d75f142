"""Secrets in texts: known shapes, and strings that a battery of tests finds random.

Long unbroken strings are tested for randomness: how evenly they use the alphabet of their
encoding (chi-squared), how often they change between letters, digits and signs (runs), and
how little a character says about the next (serial correlation). Each test scores how far a
string lies from what ordinary words and identifiers of its length show. The scores are
combined, and within each class of lengths a cut is set over the whole corpus so that the
expected share of false findings stays below a limit (Benjamini-Hochberg).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.llm.common import read_table

#: Known shapes in the order in which they are listed, with the least length of a find;
#: the length of an assignment is that of the value assigned.
ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[" + "\"'" + r"]?\x20*[:=]\x20*["
          + "\"'" + r"]?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 8

#: Strings to test, and the lengths at which a new class begins.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
LENGTH_CLASSES = (20, 28, 40, 64)

#: What ordinary material shows: the chance that two of its characters are equal, the share
#: of neighbours of different classes, and the correlation of neighbours in counted or
#: repeated strings.
TEXT_REPEATS, TEXT_CHANGES, TEXT_CORRELATION = 0.066, 0.35, 0.5

CLASS_CHANGE = r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"

#: Scores are counted in steps of this size to set the cuts.
STEP = 0.05


def matches(text: Column, found: Column, pattern: str) -> Column:
    """``array<struct<start, end, value>>`` in code points, end exclusive, for ``found``: the
    leftmost matches of ``pattern`` that don't overlap. No match may be empty."""
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The text between matches gives each match its place.
    parts = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(parts, start, add, lambda state: state["spans"])
                  ).otherwise(none)


def serial_correlation(letters: Column) -> Column:
    """Correlation of each character's code with the next one's; 1 if all are equal."""
    zero = F.lit(0.0)
    start = F.struct(zero.alias("n"), zero.alias("first"), zero.alias("last"), zero.alias("sum"),
                     zero.alias("squares"), zero.alias("products"))

    def add(state: Column, letter: Column) -> Column:
        x = F.ascii(letter).cast("double")
        return F.struct(
            (state["n"] + 1).alias("n"), F.when(state["n"] == 0, x).otherwise(state["first"])
            .alias("first"), x.alias("last"), (state["sum"] + x).alias("sum"),
            (state["squares"] + x * x).alias("squares"),
            (state["products"] + state["last"] * x).alias("products"))

    def finish(state: Column) -> Column:
        mean = state["sum"] / state["n"]
        together = (state["products"] - mean * (2 * state["sum"] - state["first"] - state["last"])
                    + (state["n"] - 1) * mean * mean)
        spread = state["squares"] - state["sum"] * mean
        return F.when(spread > 1e-6, together / spread).otherwise(F.lit(1.0))

    return F.aggregate(letters, start, add, finish)


def randomness(s: Column) -> Column:
    """Combined score of a string: around zero or below for ordinary material, and larger the
    more clearly the string is random. Its cost grows in step with the length."""
    n = F.length(s).cast("double")
    symbols = (F.when(s.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 16.0).when(s.rlike("^[A-Z2-7]+=*$"), 32.0)
               .when(s.rlike("^[a-z0-9]+$"), 36.0).otherwise(64.0))
    letters = F.split(s, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(s, c, F.lit(""))), F.lit(2.0)))
    excess = F.greatest(TEXT_REPEATS * symbols, F.lit(2.0)) - 1
    even = ((symbols - 1 + n * excess - (symbols * squares / n - n))
            / F.sqrt(2 * (symbols - 1) + 4 * n * excess))
    changes = ((F.regexp_count(s, F.lit(CLASS_CHANGE)) - 0.5 - (n - 1) * TEXT_CHANGES)
               / F.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES)))
    apart = ((TEXT_CORRELATION - serial_correlation(letters)) * F.sqrt(n)
             / (1 - TEXT_CORRELATION ** 2) ** 0.5)
    # Strings of one letter case, capital or not, change class at most once: never random.
    return (F.when(s.rlike("^(?:[A-Z]?[a-z]+|[A-Z]+)$"), F.lit(-1.0))
            .otherwise((even + changes + apart) / 3 ** 0.5))


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (five-term approximation)."""
    a = F.abs(z)
    t = 1 / (1 + 0.2316419 * a)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (
        -1.821255978 + t * 1.330274429))))
    tail = F.exp(-a * a / 2) / (2 * 3.141592653589793) ** 0.5 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def length_class(size: Column) -> Column:
    out = F.lit(0)
    for i, least in enumerate(LENGTH_CLASSES):
        out = F.when(size >= least, F.lit(i)).otherwise(out)
    return out


def random_cuts(texts: DataFrame, false_share: float) -> dict[int, float]:
    """Least score of a finding for each length class, from the scores of all texts.

    Every distinct string is one test. Only counts by class and score step are compared, so
    the table to sort has a fixed size.
    """
    value = F.explode(F.regexp_extract_all(F.col("text"), F.lit(CANDIDATE), F.lit(0)))
    steps = (texts.select(value.alias("s")).distinct()
             .select(length_class(F.length("s")).alias("c"),
                     F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(12.0), randomness(F.col("s"))))
                             / STEP).alias("step"))
             .groupBy("c", "step").agg(F.count("*").alias("n"))
             .withColumn("p", upper_tail(F.col("step") * STEP)).collect())
    cuts: dict[int, float] = {}
    for c in {r.c for r in steps}:
        rows = sorted((r for r in steps if r.c == c), key=lambda r: -r.step)
        total, above = sum(r.n for r in rows), 0
        for r in rows:
            above += r.n
            if r.p <= false_share * above / total:
                cuts[c] = r.step * STEP
    return cuts


def least_score(size: Column, cuts: dict[int, float]) -> Column:
    """The cut for a string of length ``size``; a class without findings has none."""
    out = F.lit(float("inf"))
    for i, least in enumerate(LENGTH_CLASSES):
        out = F.when(size >= least, F.lit(cuts.get(i, float("inf")))).otherwise(out)
    return out


def find_secrets(docs: DataFrame, false_share: float = 0.001, column: str = "secrets") -> DataFrame:
    """The columns of ``docs`` and ``column``: all finds as ``array<struct<start, kind, end>>``
    in order, in code points, end exclusive; ``kind`` is a place in :data:`KINDS`.

    The texts are read twice: once to set the cuts of the randomness tests over the whole
    corpus, once to find. Nothing but score counts is shuffled. A random string that touches a
    known shape is left to that shape. A missing text counts as empty, repeated rows stay
    repeated, and an earlier column of that name is replaced.
    """
    rows = docs.select(F.struct("*").alias("_row"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    cuts = random_cuts(rows, false_share)
    patterns = {"_assign": ASSIGN, "_access": ACCESS, "_hex": HEX, "_long": CANDIDATE}
    rows = rows.withColumns({name: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
                             for name, pattern in patterns.items()})
    rows = rows.withColumns({name: matches(text, F.col(name), pattern)
                             for name, pattern in patterns.items()})

    def spans(name: str, keep=None) -> Column:
        found = F.filter(name, keep) if keep else F.col(name)
        kind = list(patterns).index(name)
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))

    rows = rows.withColumn("_known", F.concat(
        spans("_assign", lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 2)) >= LEAST_VALUE),
        spans("_access"), spans("_hex")))
    random = spans("_long", lambda x: (
        randomness(x["value"]) >= least_score(F.length(x["value"]), cuts))
        & ~F.exists("_known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    return rows.withColumn("_found", F.array_sort(F.concat("_known", random))).select(
        *[F.col("_row")[c].alias(c) for c in docs.columns if c != column], F.col("_found").alias(column))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def redact(found: DataFrame, mark: str = "[secret]", column: str = "secrets") -> DataFrame:
    """The rows of :func:`find_secrets` with every find in ``text`` replaced by ``mark``, and
    without ``column``. Finds that overlap share one mark; other texts stay as they are."""
    text = F.col("text")

    def add(state: Column, x: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        return F.when(x["start"] >= state["at"], F.struct(
            x["end"].alias("at"), F.concat(state["out"], gap, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(state["at"], x["end"]).alias("at"), state["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(column, start, add, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size(column) > 0, clean).otherwise(text)).drop(column)


def corpus_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, a digest of their places, and
    all places including random strings."""
    found = find_secrets(read_table(spark, root, "documents"))
    known = F.filter("secrets", lambda x: x["kind"] < KINDS.index("random"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
