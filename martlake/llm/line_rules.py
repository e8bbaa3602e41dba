"""Quality rules from line frequency: boilerplate lines go, documents left with too little text are rejected.

A line is normalised (trimmed, lower-cased, digit runs folded), hashed and
counted by distinct documents within its host.  Lines above the limits are
boilerplate and taken out of the text.  A document that loses more than the
allowed share of its characters is depleted.

Everything is a DataFrame expression.  Counting is partially aggregated before
each shuffle, so a host or line holding a large share of all rows costs one
partial row per input partition; the join that marks lines is an equi-join
adaptive execution may split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.rows import ROW_KEYS, SPACE_CLASS, SPACES, let, with_row_keys

SYMBOLS = r"[#*$%&|<>]"


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice in the array.

    Windows become 64-bit numbers: the high bits of their hash, and their
    position in as many low bits as the array's length needs.  After one sort,
    equal windows are neighbours.  In a very long text few bits are left for the
    hash, so the words of the nearest neighbours are compared too.
    """
    n = F.size(tokens)
    bits = F.length(F.bin(n)).cast("int")

    def numbered(ws: Column, b: Column) -> Column:
        def window(i: Column) -> Column:
            h = F.shiftright(F.xxhash64(*[F.get(ws, i + k) for k in range(width)]), 1)  # so that differences fit in 64 bits
            return h - F.pmod(h, b) + i
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(ws) - width), window))

    def repeats(ws: Column, s: Column, b: Column) -> Column:
        def alike(x: Column, y: Column) -> Column:
            i, j = F.pmod(x, b).cast("int"), F.pmod(y, b).cast("int")
            return reduce(Column.__and__, [F.get(ws, i + k) == F.get(ws, j + k) for k in range(width)])

        def same(x: Column, i: Column) -> Column:
            near = (F.get(s, i + 1) - x < b) | (x - F.get(s, i - 1) < b)
            return near & reduce(Column.__or__, [alike(x, F.get(s, i + step)) for step in (1, -1, 2, -2)])
        return F.sort_array(F.transform(F.filter(s, same), lambda x: F.pmod(x, b)))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    size = F.expr("1L").cast("bigint")
    block = F.call_function("shiftleft", size, bits)
    counted = let(tokens, lambda ws: let(block, lambda b: let(numbered(ws, b), lambda s: let(repeats(ws, s, b), covered))))
    return F.when(n >= width, counted).otherwise(F.lit(0).cast("bigint"))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds word, symbol and repetition counts of each whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    spoken = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    return (
        docs.withColumn("__words", words(text))
        .withColumns({
            "n_words": F.size("__words").cast("bigint"),
            "word_chars": F.char_length(F.regexp_replace(text, f"[{SPACE_CLASS}]+", "")).cast("bigint"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
            "n_dup_lines": let(spoken, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
            "n_repeat_words": repeated_window_words(F.col("__words")),
        })
        .drop("__words")
    )


def host_of(host_column: str) -> Column:
    return F.coalesce(F.col(host_column).cast("string"), F.lit(""))


def host_lines(docs: DataFrame, host_column: str, text_column: str) -> DataFrame:
    """One row per non-blank line: row keys, host, position in the text, hash of the normalised line."""
    line = F.trim(F.col("__line"), F.lit(SPACES))
    return (
        docs.select(*ROW_KEYS, host_of(host_column).alias("__host"), F.posexplode(F.split(F.col(text_column), "\n")).alias("__at", "__line"))
        .where(line != "")
        .select(*ROW_KEYS, "__host", "__at", F.xxhash64(F.regexp_replace(F.lower(line), "[0-9]+", "0")).alias("__hash"))
    )


def line_chars(text: Column) -> Column:
    """The characters of all lines, without white space around them."""
    lengths = F.transform(F.split(text, "\n"), lambda x: F.char_length(F.trim(x, F.lit(SPACES))))
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, x: a + x)


def drop_frequent_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_documents: int = 10,
    min_share: float = 0.001,
) -> DataFrame:
    """Adds ``kept_text``, the text without its boilerplate lines, to every row.

    A line is boilerplate where more than ``min_documents`` documents of its
    host hold it and they are more than ``min_share`` of the host's documents.
    Rows without a host form one host.  The other lines, blank ones included,
    stay as they are and in order; a null text stays null.
    """
    keyed = with_row_keys(docs, id_column, text_column)
    lines = host_lines(keyed, host_column, text_column)
    hosts = lines.groupBy("__host").agg(F.count_distinct("__row_id").alias("__documents"))
    frequent = (
        lines.groupBy("__host", "__hash").agg(F.count_distinct("__row_id").alias("__holders"))
        .where(F.col("__holders") > min_documents)
        .join(hosts, "__host")
        .where(F.col("__holders") > min_share * F.col("__documents"))
        .select("__host", "__hash")
    )
    dropped = lines.join(frequent, ["__host", "__hash"]).groupBy(*ROW_KEYS).agg(F.collect_set(F.struct("__host", "__at")).alias("__dropped"))
    text = F.col(text_column)
    # Rows of the same id and text may differ in their host.
    here = F.transform(F.filter("__dropped", lambda x: x["__host"] == host_of(host_column)), lambda x: x["__at"])

    def without(ls: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), here)
        return F.array_join(F.transform(left, lambda i: F.get(ls, i)), "\n")

    return (
        keyed.join(dropped, ROW_KEYS, "left")
        .withColumn("kept_text", F.when(F.col("__dropped").isNull(), text).otherwise(let(F.split(text, "\n"), without)))
        .drop("__dropped", *ROW_KEYS)
    )


def line_frequency_verdicts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_documents: int = 10,
    min_share: float = 0.001,
    min_left: float = 0.5,
) -> DataFrame:
    """Adds ``kept_text``, ``boilerplate_share`` (of characters) and ``depleted`` to every row.

    ``kept_text`` is the text without its boilerplate lines, as
    ``drop_frequent_lines`` finds them.  A document keeps at least ``min_left``
    of its characters or is depleted.  Empty and null texts have no lines to
    lose and are not depleted.  Columns of the input named like the results
    are replaced.
    """
    kept = drop_frequent_lines(docs, id_column, text_column, host_column, min_documents, min_share)
    text = F.col(text_column)
    lost = let(line_chars(text), lambda n: (n - line_chars(F.col("kept_text"))) / n)
    share = F.when(text != F.col("kept_text"), lost).otherwise(F.lit(0.0))
    return kept.withColumn("boilerplate_share", share).withColumn("depleted", F.col("boilerplate_share") > 1 - min_left)
