"""Quality rules: repetition counts and distribution divergence per document.

A document fails the base rules when it has fewer than ``MIN_WORDS`` words or
when more than ``MAX_REPEAT_PERCENT`` percent of its words lie in eight-word
windows that occur more than once in it.  The others are compared with their
language: the histogram of character classes and the histogram of common words
must each lie within a Jensen-Shannon distance of the language's own.

The common words of a language are the most frequent ones in its documents, and
references are the histograms of these documents together, so both cover the
whole corpus and every language in it.  Documents without a language form one of
their own.  Null texts count as empty, very long ones are counted whole, and
repeated rows are judged one by one.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import let, text_or_empty, words_of, written
from tidemark.operators.relational import join_with_small
from tidemark.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

# Shorter documents have too few characters or words for a stable histogram.
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 100
MAX_CLASS_DISTANCE = 0.3
MAX_COMMON_DISTANCE = 0.27

# A language with fewer words has no settled common words, and its documents are not compared by them.
MIN_WORDS_OF_LANGUAGE = 5_000
COMMON_WORDS = 12

# Character classes beside lower-case ASCII letters: capitals, digits, rule symbols, sentence marks, all others.
CLASSES = [r"[A-Z]", r"[0-9]", SYMBOLS, r"[.,;:!?'\"()-]"]


def repeated_window_words(words: Column) -> Column:
    """Number of words in eight-word windows that occur at least twice in ``words``."""
    def joined(hashes: Column, step: int) -> Column:
        """Hashes of windows twice as long, from those of two windows ``step`` words apart."""
        return let(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))), F.slice(h, 1 + step, F.size(h)),
            lambda first, second: F.xxhash64(first, second)))

    hashes = joined(joined(joined(F.transform(words, lambda word: F.xxhash64(word)), 1), 2), 4)

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: let(F.array_sort(F.transform(
            F.filter(o, lambda x, k: (x.h == F.get(o, k - 1).h).eqNullSafe(True)
                     | (x.h == F.get(o, k + 1).h).eqNullSafe(True)),
            lambda x: x.i)), total_cover))

    def total_cover(starts: Column) -> Column:
        each = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(each, F.lit(0).cast("long"), lambda total, x: total + x)

    repeats = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) > WINDOW, repeats).otherwise(F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def common_words(docs: DataFrame) -> DataFrame:
    """The most frequent words of letters of each language, small and capital letters alike: ``_lang, top``."""
    words = docs.select("lang", F.explode(words_of(F.lower(text_or_empty()))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).where(F.col("word").rlike(r"^\p{L}+$"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_WORDS)
    return best.groupBy(F.col("lang").alias("_lang")).agg(F.array_sort(F.collect_list("word")).alias("top"))


def common_word_counts(words_found: Column, top: Column) -> Column:
    """How often each word of ``top`` stands among the words of a document."""
    spaced = F.lower(F.concat(F.lit("  "), F.array_join(words_found, "  "), F.lit("  ")))
    return let(spaced, lambda s: F.transform(top, lambda word: (
        (F.octet_length(s) - F.octet_length(F.replace(s, F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")))) / (F.octet_length(word) + 2))))


def document_features(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, the rule counts and the two histograms."""
    docs = docs.select("doc_id", "lang", text_or_empty().alias("text"))
    top = written(common_words(docs), "common-words")
    parts = (join_with_small(docs, top, F.col("lang").eqNullSafe(F.col("_lang")), "left")
             .select("doc_id", "lang", "text", "top", words_of(F.col("text")).alias("words")))
    text, words = F.col("text"), F.col("words")
    solid = F.array_join(words, "")
    others = F.regexp_replace(solid, "[a-z]+", "")
    parts = parts.select("*", F.length(solid).cast("long").alias("word_chars"), others.alias("others"))
    counted = [F.regexp_count("others", F.lit(pattern)).cast("double") for pattern in CLASSES]
    return parts.select(
        "doc_id", "lang", F.xxhash64(text).alias("text_hash"),
        F.size(words).cast("long").alias("n_words"),
        "word_chars",
        F.regexp_count("others", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words"),
        F.array((F.col("word_chars") - F.length("others")).cast("double"), *counted).alias("classes"),
        common_word_counts(words, F.col("top")).alias("common"))


def with_rest(counts: Column, total: Column) -> Column:
    """A histogram as shares of ``total``, what the counts leave over as its last bin."""
    def share(c: Column) -> Column:
        return F.concat(F.transform(c, lambda x: x / total),
                        F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(c, F.lit(0.0), lambda a, x: a + x) / total)))
    return F.when(total > 0, let(counts, share))


def shannon_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2: the square root of the divergence, from 0 to 1."""
    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (term(x, y) + term(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def language_references(features: DataFrame) -> DataFrame:
    """Both histograms of each language, over all its documents."""
    def summed(name: str, bins: int) -> Column:
        return F.array(*[F.sum(F.coalesce(F.get(F.col(name), F.lit(i)), F.lit(0.0))) for i in range(bins)])
    sums = features.groupBy("lang").agg(
        summed("classes", len(CLASSES) + 1).alias("classes"), summed("common", COMMON_WORDS).alias("common"),
        F.sum("word_chars").alias("chars"), F.sum("n_words").alias("words"),
        F.coalesce(F.max(F.size("common")), F.lit(0)).alias("bins"))
    return sums.select(F.col("lang").alias("_lang"), with_rest(F.col("classes"), F.col("chars")).alias("_classes"),
                       F.when(F.col("words") >= MIN_WORDS_OF_LANGUAGE, with_rest(F.slice("common", 1, F.col("bins")), F.col("words"))).alias("_common"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Rule counts, distances to the language and the verdict ``kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    """
    return judged(written(document_features(docs), "quality"))


def judged(features: DataFrame) -> DataFrame:
    """The verdicts on written features."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    class_distance = shannon_distance(with_rest(F.col("classes"), F.col("word_chars")), F.col("_classes"))
    common_distance = shannon_distance(with_rest(F.col("common"), F.col("n_words")), F.col("_common"))
    far = (((F.col("word_chars") >= MIN_CHARS_FOR_CLASSES) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
           | ((F.col("n_words") >= MIN_WORDS_FOR_COMMON) & (F.col("common_distance") > MAX_COMMON_DISTANCE)))
    return (features.join(language_references(features), F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumn("class_distance", class_distance)
            .withColumn("common_distance", common_distance)
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
            .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "class_distance", "common_distance"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    kept = docs.columns
    failed = (judge_quality(docs).where("not kept")
              .select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct())
    rows = docs.select(F.struct(*kept).alias("row"), "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
    return rows.join(failed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left_anti").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document of the ``documents`` table."""
    return judge_quality(read_table(spark, folder, "documents")).drop("text_hash")
