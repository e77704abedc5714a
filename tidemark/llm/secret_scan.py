"""Secret scan: known credential shapes, and high-entropy strings found by a sliding window.

Three patterns give the base spans: assignments such as a password after an
equals sign, access key ids, and long hexadecimal strings.  Beside them every
long unbroken string is a candidate.  A window slides over it; the Shannon
entropy of its characters follows from counts that are kept as it moves.  A candidate is reported when its highest window
entropy reaches the threshold of its character class, unless the allow-list
names it or a base span covers it.

Spans are ``kind:start:end`` in code points, end exclusive.  Null and empty
texts have no spans, repeated rows are scanned one by one, and an empty table
gives no rows.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import let, text_or_empty
from tidemark.tables import read_table

# kind: the pattern, the group whose length counts (0: the whole match) and the least length.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = {
    "assign": (ASSIGN, 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# The shortest text each pattern can be found by, to leave most texts after one quick look.
HINTS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)",
    "access": r"AKIA",
    "hex": r"[0-9a-f]{24}",
}

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]+"
CANDIDATE_HINT = r"[A-Za-z0-9+/_=-]{20}"

# Least window entropy in bits by character class, first match wins.  Twenty characters hold at most 4.32 bits.
# Each finds nine in ten or more of random strings of 32 characters of its class.
ENTROPY_CLASSES = [
    (r"^[A-Fa-f0-9-]+$", 3.0),
    (r"^[a-z_=/-]+$|^[A-Z_=/-]+$|^[A-Z]?[a-z]+$", 3.65),
    (r"[0-9]", 3.7),
    (r"", 3.95),
]

# Strings that look random and are none: numbers, identifiers in UUID form, words of one case joined by signs,
# paths, and placeholders.
ALLOWED = [
    r"^[0-9-]+$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^[_=/-]*([a-z]+[_=/-]+)+[a-z]*$|^[_=/-]*([A-Z]+[_=/-]+)+[A-Z]*$|^[_=/-]+([a-z]+|[A-Z]+)$",
    r"^/?([a-z0-9_-]+/)+[a-z0-9_-]*$",
    r"(?i)example|placeholder|xxxx|1234567890|abcdefgh",
]


def matches(text: Column, kind: str, pattern: str, group: int, least: int, hint: str) -> Column:
    """Leftmost non-overlapping matches as structs ``start, end, kind, value``.

    Each step takes the stretch before a match and the match, starting where
    the last one ended, so the running length of the stretches gives positions.
    """
    step = rf"\G(?s:(.*?))({pattern})"
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(step), F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, F.lit(step), F.lit(2)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        value = F.regexp_extract(pair["found"], pattern, group)
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(value) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(text.rlike(hint), found).otherwise(start["spans"])


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row of ``value``.

    Entropy is ``log2 n - sum(c log2 c) / n`` over the counts ``c`` of the ``n``
    characters.  The counts travel with the window: a step takes one from the
    character that leaves, gives one to the character that enters, and changes
    the sum by these two alone.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def scan(codes: Column, alphabet: Column) -> Column:
        first = F.transform(alphabet, lambda _, k: F.size(F.filter(F.slice(codes, 1, window), lambda code: code == k)))
        total = F.aggregate(first, F.lit(0.0), lambda sum_, count: sum_ + weight(count))

        def slide(state: Column, i: Column) -> Column:
            leaves, enters = F.get(codes, i), F.get(codes, i + window)
            old = F.get(state["counts"], leaves)
            new = F.get(state["counts"], enters) - (leaves == enters).cast("int")
            now = state["sum"] - weight(old) + weight(old - 1) - weight(new) + weight(new + 1)
            counts = F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
            return F.struct(counts.alias("counts"), now.alias("sum"), F.least(state["least"], now).alias("least"))

        steps = F.when(F.size(codes) > window, F.sequence(F.lit(0), F.size(codes) - window - 1)).otherwise(F.array().cast("array<int>"))
        start = F.struct(first.alias("counts"), total.alias("sum"), total.alias("least"))
        return F.log2(F.lit(float(window))) - F.aggregate(steps, start, slide, lambda state: state["least"]) / window

    def coded(chars: Column) -> Column:
        """Characters become places in the string's own alphabet, under which their counts are kept."""
        return let(F.array_distinct(chars), lambda alphabet: let(
            F.transform(chars, lambda char: F.array_position(alphabet, char).cast("int") - 1), lambda codes: scan(codes, alphabet)))

    return let(F.split(value, ""), coded)


def random_strings(text: Column, base: Column) -> Column:
    """Candidate strings outside the base spans whose entropy reaches the threshold of their class."""
    def reported(span: Column) -> Column:
        value = span["value"]
        threshold = F.lit(None).cast("double")
        for pattern, least in reversed(ENTROPY_CLASSES):
            threshold = F.when(value.rlike(pattern), F.lit(least)).otherwise(threshold)
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | value.rlike(pattern)
        covered = F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return F.when(covered | allowed, F.lit(False)).otherwise(highest_entropy(value) >= threshold)

    return F.filter(matches(text, "entropy", CANDIDATE, 0, WINDOW, CANDIDATE_HINT), reported)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Base and entropy spans of every row of ``docs``: ``doc_id, assign, access, hex, base, entropy``."""
    found = docs.select("doc_id", text_or_empty().alias("text"))
    for kind, (pattern, group, least) in BASE_PATTERNS.items():
        found = found.withColumn(kind, matches(F.col("text"), kind, pattern, group, least, HINTS[kind]))
    # By start, then in the order of the kinds: a stable order of the start alone, as each kind is in order.
    order = F.create_map(*[F.lit(x) for i, kind in enumerate([*BASE_PATTERNS, "entropy"]) for x in (kind, i)])

    def ordered(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))

    found = found.withColumn("base", ordered(F.concat(*BASE_PATTERNS)))
    return (found.withColumn("entropy", random_strings(F.col("text"), F.col("base")))
            .withColumn("spans", ordered(F.concat("base", "entropy"))).drop("text"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document of the ``documents`` table, without their values."""
    found = find_secrets(read_table(spark, folder, "documents"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
