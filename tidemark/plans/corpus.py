"""Text-corpus jobs: token streams and the word-count job."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import text
from tidemark.operators.relational import join_hot
from tidemark.operators.userfn import flat_map_rows
from tidemark.session import checkpoint_root, run_folder
from tidemark.sources.files import read_key_counts, scan_text, write_key_counts
from tidemark.tables import read_table


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every corpus line, with its 1-based position."""
    lines = read_table(spark, folder, "corpus_lines")
    return text.tokenize(lines, "value", ["line_id", "doc_path"])


def word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the ``corpus_lines`` table."""
    return text.word_count(read_table(spark, folder, "corpus_lines"), "value")


def word_count_folder(spark: SparkSession, input_folder: str, output: str | None = None) -> DataFrame:
    """The word-count job: every text file under ``input_folder`` in, ``word<TAB>count`` files out.

    Returns the counts read back from the written files.
    """
    counts = text.word_count(scan_text(spark, input_folder), "value")
    output = output or run_folder(spark, "word-counts")
    write_key_counts(counts, "word", "n", output)
    return read_key_counts(spark, output, "word", "n")


def line_words(line: str) -> list[str]:
    """The words of a line, as the word count cuts them."""
    return re.findall(r"[^ \t\n\r\f]+", line)


def corpus_index(spark: SparkSession, folder: str, words: Callable[[str], Iterable[str]] = line_words) -> DataFrame:
    """For every word the files that hold it; ``words`` gives the words of one line.

    ``n`` and ``first_line`` say how often and where first the file has the
    word, ``n_files`` how many files do.
    """
    def found(lines: pd.DataFrame) -> pd.DataFrame:
        lists = lines["value"].map(lambda line: list(words(line)), na_action="ignore")
        return lines.assign(word=lists).explode("word").dropna(subset="word")[["word", "doc_path", "line_no"]]

    lines = read_table(spark, folder, "corpus_lines").select("doc_path", "line_no", "value")
    files = (flat_map_rows(lines, found, "word string, doc_path string, line_no int").groupBy("word", "doc_path")
             .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")))
    checkpoint_root(spark)
    files = files.checkpoint()      # the user's function runs once
    # A common word stands in nearly every file.
    return join_hot(files, files.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), ["word"])


# DuckDB statements over ``corpus_lines``.  Separators are space, tab, line
# feed, carriage return and form feed.
CORPUS_INDEX_SQL = r"""
WITH words AS (
  SELECT doc_path, line_no, unnest(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word
  FROM corpus_lines
), files AS (
  SELECT word, doc_path, count(*)::BIGINT AS n, min(line_no) AS first_line FROM words GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS n_files FROM files
"""

TOKENS_SQL = r"""
WITH pieces AS (
  SELECT line_id, doc_path,
         list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '') AS toks
  FROM corpus_lines
)
SELECT line_id, doc_path, generate_subscripts(toks, 1)::INTEGER AS pos, unnest(toks) AS token FROM pieces
"""

WORD_COUNTS_SQL = r"""
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word
  FROM corpus_lines)
GROUP BY word
"""
