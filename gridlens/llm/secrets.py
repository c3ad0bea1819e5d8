"""Find secrets in texts: known forms, and strings that look randomly generated.

Known forms are assignments to password-like names, access key ids and long hex
runs. Beyond them, long unbroken strings with letters are tested for randomness:
their encoding is inferred, and chi-squared uniformity over its alphabet, the
number of runs about its middle, the correlation of neighbouring symbols and the
share of letters that are common in words are combined into one p-value. Long
strings betray order more easily than short ones, and strings of letters are
words more often than those of hex digits, so non-random strings are ruled out
by false-discovery control within each class of length and encoding, over the
whole corpus; what remains is reported. The control thus limits the share of
random strings that are missed, not that of false alarms.

Spans are code point positions, end exclusive. Defined cases: a null text is
empty and has no spans; equal texts get equal spans; an empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.words import combined_before, let

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_CHARS = 6
# Runs are maximal, so a least length in the pattern drops exactly the short ones.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,end:int>>"

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Ordered alphabets a candidate may be written in, narrowest first.
ALPHABETS = (DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, LOWER + "234567", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
             UPPER + LOWER, DIGITS + UPPER + LOWER, UPPER + LOWER + DIGITS + "+/_-")
# Four of five letters of European texts are among these twelve.
UNCOMMON = r"(?i)[^aeionrstlhdu]"
BINS = 4
FALSE_DISCOVERY_RATE = 0.05
BUCKETS_PER_DECADE = 20
MAX_BUCKET = 400


def match_spans(text: Column, pattern: str, valid: Column | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches, those where ``valid`` (an array of flags) is true."""
    sizes = let(F.split(text, pattern), lambda pieces: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m, i: F.struct(
        F.char_length(F.get(pieces, i)).alias("gap"), F.char_length(m).alias("size"))))
    laid_out = lambda found: let(
        combined_before(F.transform(found, lambda x: x["gap"] + x["size"]), F.lit(0), lambda a, b: a + b),
        lambda begins: F.transform(found, lambda x, i: F.struct(
            (F.get(begins, i) + x["gap"]).alias("start"), (F.get(begins, i) + x["gap"] + x["size"]).alias("end"))))
    spans = let(sizes, laid_out)
    if valid is not None:
        spans = let(valid, lambda flags: F.filter(spans, lambda s, i: F.get(flags, i)))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation (error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _common(text: Column) -> Column:
    """Number of letters that are common in words."""
    return F.char_length(F.regexp_replace(text, UNCOMMON, ""))


def _battery(symbols: Column, size: Column, common: Column, share: Column) -> Column:
    """Combined p-value of randomness for symbol numbers 0..size-1; small means ordered.

    ``common`` symbols are letters common in words, as are a ``share`` of the alphabet.
    """
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    n = F.size(symbols).cast("double")
    # Expected share of a bin: its number of symbols, which differs where the alphabet doesn't divide evenly.
    expected = lambda b: n * (F.ceil((b + 1) * size / BINS) - F.ceil(b * size / BINS)) / size
    chi = let(F.transform(symbols, lambda s: F.floor(s * BINS / size)), lambda bins: total(F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: let(expected(b), lambda e: F.pow(F.size(F.filter(bins, lambda x: x == b)) - e, 2) / e))))
    runs = let(F.transform(symbols, lambda s: s * 2 >= size), lambda high: F.struct(
        F.size(F.filter(high, lambda h: h)).cast("double").alias("high"),
        F.size(F.filter(high, lambda h, i: (i == 0) | (h != F.get(high, i - 1)))).cast("double").alias("runs")))
    serial = let(F.transform(symbols, lambda s: s - (size - 1) / 2), lambda c: total(F.transform(
        c, lambda x, i: F.when(i == 0, F.lit(0.0)).otherwise(x * F.get(c, i - 1)))) / F.greatest(total(F.transform(c, lambda x: x * x)), F.lit(1e-9)))

    def combined(x: Column) -> Column:
        n, n1 = x["n"], x["r"]["high"]
        df = BINS - 1
        uniform = _tail((F.pow(x["chi"] / df, 1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df)))
        mean = 2 * n1 * (n - n1) / n + 1
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
        runs_p = F.when((n1 == 0) | (n1 == n), F.lit(0.0)).otherwise(2 * _tail(F.abs(x["r"]["runs"] - mean) / spread))
        serial_p = 2 * _tail(F.abs(x["serial"]) * F.sqrt(n))
        wordlike = _tail((common - 0.5 - n * share) / F.sqrt(n * share * (1 - share)))
        return F.least(F.lit(1.0), 4 * F.least(uniform, runs_p, serial_p, wordlike))

    return let(F.struct(n.alias("n"), chi.alias("chi"), runs.alias("r"), serial.alias("serial")), combined)


def encoding(token: Column) -> Column:
    """Number of the narrowest of ``ALPHABETS`` that ``token`` fits; null without letters."""
    return F.when(token.rlike("[A-Za-z]"), F.coalesce(*[
        F.when(token.rlike(f"^[{letters}]+$"), F.lit(k)) for k, letters in enumerate(ALPHABETS)]))


def randomness(token: Column) -> Column:
    """p-value of ``token`` under random generation; null without letters."""
    alphabet = F.get(F.array(*[F.lit(letters) for letters in ALPHABETS]), encoding(token))
    chars = F.filter(F.split(token, ""), lambda c: c != "")
    return let(alphabet, lambda letters: F.when(letters.isNotNull(), let(
        F.transform(chars, lambda c: F.instr(letters, c).cast("double") - 1),
        lambda numbers: _battery(numbers, F.char_length(letters).cast("double"), _common(token), _common(letters) / F.char_length(letters)))))


def token_class(token: Column) -> Column:
    """Length classes by doubling (16-31, 32-63, 64-127 and so on), each by encoding."""
    return (len(ALPHABETS) * F.floor(F.log2(F.char_length(token).cast("double"))) + encoding(token)).cast("int")


def p_bucket(p: Column) -> Column:
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * BUCKETS_PER_DECADE), F.lit(MAX_BUCKET)).cast("int")


def ordered_limits(docs: DataFrame) -> dict[int, int]:
    """Per token class, the p-value bucket from which candidates are ruled out as ordered.

    Benjamini-Hochberg over bucket counts: 31 lengths, 11 encodings and 401
    buckets at most, however many candidates there are.
    """
    counts = docs.where(F.col("text").rlike(CANDIDATE)).select(F.explode(
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("token")).select(
        token_class(F.col("token")).alias("class"), randomness(F.col("token")).alias("p")).where(
        F.col("p").isNotNull()).groupBy("class", p_bucket(F.col("p")).alias("bucket")).count().collect()
    limits: dict[int, int] = {}
    for kind in {r["class"] for r in counts}:
        own = {r["bucket"]: r["count"] for r in counts if r["class"] == kind}
        total, below, limit = sum(own.values()), 0, MAX_BUCKET + 1
        for bucket in sorted(own, reverse=True):
            below += own[bucket]
            if 10 ** (-bucket / BUCKETS_PER_DECADE) <= FALSE_DISCOVERY_RATE * below / total:
                limit = bucket
        limits[kind] = limit
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: array of (start, kind number, end) sorted by start, kinds numbered as in KINDS."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    limits = ordered_limits(docs)
    text = F.col("text")
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    known = docs.select("doc_id", "text", F.flatten(F.array(*[F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end"))) for k, spans in enumerate((
            match_spans(text, ASSIGN, F.transform(values, lambda v: F.char_length(v) >= ASSIGN_VALUE_CHARS)),
            match_spans(text, ACCESS), match_spans(text, HEX)))])).alias("known"))

    def generated(token: Column) -> Column:
        limit = F.try_element_at(F.create_map(*[F.lit(x) for pair in sorted({-1: 0, **limits}.items()) for x in pair]), token_class(token))
        return F.coalesce(p_bucket(randomness(token)) < limit, F.lit(False))

    def outside(spans: Column) -> Column:
        """The candidates among all spans in order that overlap no known one: none that began before, nor the next."""
        ends = combined_before(F.transform(spans, lambda s: F.when(s["token"].isNull(), s["end"]).otherwise(0)), F.lit(0), lambda a, b: F.greatest(a, b))
        return let(ends, lambda latest: F.filter(spans, lambda s, i: s["token"].isNotNull() & (F.get(latest, i) <= s["start"]) & (
            F.coalesce(F.get(spans, i + 1)["start"] >= s["end"], F.lit(True)))))

    tokens = let(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda found: F.transform(
        match_spans(text, CANDIDATE), lambda s, i: F.struct(s["start"], F.lit(3).alias("kind"), s["end"], F.get(found, i).alias("token"))))
    no_token = F.transform("known", lambda s: F.struct(s["start"], s["kind"], s["end"], F.lit(None).cast("string").alias("token")))
    extra = F.when(text.rlike(CANDIDATE), F.transform(F.filter(let(F.sort_array(F.concat(no_token, tokens)), outside), lambda s: generated(s["token"])),
                                                      lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return known.select("doc_id", F.sort_array(F.concat("known", F.coalesce(extra, F.slice("known", 1, 0)))).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every landed document, with counts of the known forms."""
    found = find_secrets(tables.read(spark, data_dir, "documents"))
    number = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))
