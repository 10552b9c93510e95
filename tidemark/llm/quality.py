"""Quality rules: a table of thresholds compiled into one projection, without user functions.

Each rule bounds one measure of a text.  Measures are ratios and means, so the
same table suits short and long texts.  The whole check is one pass over the
rows with no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.words import words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is that for with was on are as at by be an or "
              "der die das und in den von zu mit ist sich des auf für nicht "
              "le la les de des et un une du en que est pour dans "
              "el los las y del que se por con una su para").split()


class Rule(NamedTuple):
    """A measure must lie between ``low`` and ``high``; None leaves that side open."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("length", "n_words", 20, None),
    Rule("word_length", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.05, None),
    Rule("repeated_lines", "dup_line_share", None, 0.5),
    Rule("repeated_words", "repeat_word_share", None, 0.3),
)


def window_hashes(words: Column, width: int = WINDOW) -> Column:
    """A hash of every window of ``width`` words, in order; texts with fewer words have none."""
    return F.when(F.size(words) < width, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width))))


def repeated_words(windows: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window that occurs twice or more, given the hashes of all windows.

    Sorting (hash, start) pairs puts equal windows side by side.  Only texts
    that repeat a window pay for the sort.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # An array of one element stands in for a variable, so that the sort runs once.
    covered = F.aggregate(F.array(pairs), F.lit(0).cast("long"), lambda _, p: _span(_starts(p), width))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered)


def _starts(pairs: Column) -> Column:
    """Sorted starts of the windows whose hash stands next to an equal one."""
    near = lambda i: F.get(pairs, i).getField("h")
    twin = F.filter(pairs, lambda p, i: (p.getField("h") == near(i - 1)) | (p.getField("h") == near(i + 1)))
    return F.sort_array(twin.getField("i"))


def _span(starts: Column, width: int) -> Column:
    """Words covered by windows at sorted starts, overlaps counted once."""
    return F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last")),
        lambda acc, s: F.struct((acc.getField("n") + F.least(F.lit(width), s - acc.getField("last"))).alias("n"),
                                s.alias("last")),
        lambda acc: acc.getField("n"))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``quality``, a struct with the counts of each text (it replaces a column of that name).

    A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bare = F.translate(body, " \t\n\x0b\f\r", "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, " \t\x0b\f\r", "") != "")
    # Plain columns, because the optimiser would compute the fields of a struct once per use.
    # Their names are longer than those of all columns of the input, so they replace none.
    own = "_" * max(len(c) for c in docs.columns)
    staged = docs.withColumns({
        f"{own}words": words_of(F.col(text)), f"{own}lines": lines, f"{own}word_chars": F.length(bare).cast("long"),
        f"{own}symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long")})
    words, lines = F.col(f"{own}words"), F.col(f"{own}lines")
    hashed = staged.withColumn(f"{own}windows", window_hashes(words))
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"), F.col(f"{own}word_chars").alias("word_chars"),
        F.col(f"{own}symbols").alias("n_symbols"), F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col(f"{own}windows")).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))).cast("long").alias("n_stop_words"))
    # A filter on a plain column would move below the staged arrays and split the text again
    # for every window; it can't pass a generated one.
    return hashed.select(*[F.col(f"`{c}`") for c in docs.columns if c != "quality"], F.explode(F.array(counts)).alias("quality"))


def _measures(q: Column) -> dict[str, Column]:
    words = F.greatest(q.getField("n_words"), F.lit(1))
    return {
        "n_words": q.getField("n_words"),
        "mean_word_chars": q.getField("word_chars") / words,
        "symbols_per_word": q.getField("n_symbols") / words,
        "dup_line_share": q.getField("n_dup_lines") / F.greatest(q.getField("n_lines"), F.lit(1)),
        "repeat_word_share": q.getField("n_repeat_words") / words,
        "stop_word_share": q.getField("n_stop_words") / words,
    }


def failed_rules(quality: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a measured text breaks, in table order."""
    measures = _measures(quality)

    def broken(rule: Rule) -> Column:
        value = measures[rule.measure]
        low = F.lit(False) if rule.low is None else value < rule.low
        return low if rule.high is None else low | (value > rule.high)

    return F.array_compact(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]))


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every text and add ``failed_rules``, an array that is empty for texts to keep."""
    measured = measure_text(docs, text)
    return measured.withColumn("failed_rules", failed_rules(F.col("quality"), rules))
