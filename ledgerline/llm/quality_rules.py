"""Rule-based quality filter for documents.

A table of thresholds is compiled into one projection of text ratios and a
verdict.  Everything is a built-in expression on the row itself: no shuffle,
no user function, and the same work for one document or a billion.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import SEPARATORS

# Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "with", "are", "on", "as", "this",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "im", "nicht", "ein",
    "eine", "auf", "le", "la", "les", "et", "du", "une", "est", "pour", "que", "dans", "qui",
    "pas", "par", "sur", "au", "de", "un", "el", "los", "y", "se", "del", "las", "por", "con",
    "no", "su", "en",
)
# Codes of the languages above, and of texts whose language is not known.
STOP_WORD_LANGUAGES = ("en", "eng", "de", "deu", "ger", "fr", "fra", "fre", "es", "spa", "", "und")


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``.

    With ``languages``, documents known to be in another one pass as well.
    """

    name: str
    measure: str
    low: float
    high: float
    languages: tuple[str, ...] = ()


# Measures are SQL over the columns that text_measures adds.
RULES = (
    Rule("length", "n_words", 50, 1_000_000_000),
    Rule("word_length", "word_chars / n_words", 2, 14),
    Rule("symbols", "n_symbols / n_words", 0, 0.1),
    Rule("stop_words", "n_stop_words / n_words", 0.03, 1, STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0, 0.5),
)

# Texts repeating more than this share of their words in equal three-word
# windows, or shorter than this many words, fail before any rule is read.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_measures(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text.

    Returns the ``keep`` columns with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier line), ``n_repeat_words`` (words inside a three-word
    window that occurs at least twice) and ``n_stop_words``.  A null or blank
    text counts 0 everywhere.
    """
    inner = f"[^{SEPARATORS}]+".replace("\\", "\\\\")
    gaps = f"[{SEPARATORS}]+".replace("\\", "\\\\")
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    names = [f"`{c}`" for c in keep]
    # Each step names what the next ones use more than once, so that no text
    # is split or hashed twice.
    step = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(text), F.lit("")).alias("_text"))
    step = step.selectExpr(*names, "_text",
                           "trim(BOTH ' \\t\\n\\u000b\\u000c\\r' FROM _text) AS _body")
    step = step.selectExpr(
        *names,
        f"if(_body = '', CAST(array() AS array<string>), split(_body, '{gaps}')) AS _words",
        f"filter(split(_text, '\\n'), l -> l rlike '{inner}') AS _lines",
        "char_length(regexp_replace(_text, '[^#*$%&|<>]+', '')) AS n_symbols")
    step = step.selectExpr(
        *names, "size(_words) AS n_words", "char_length(array_join(_words, '')) AS word_chars",
        "n_symbols", "size(_lines) AS n_lines",
        "size(_lines) - size(array_distinct(_lines)) AS n_dup_lines",
        f"size(filter(_words, w -> lower(w) IN ({stop}))) AS n_stop_words",
        "slice(transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))),"
        " 1, greatest(size(_words) - 2, 0)) AS _windows")
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words")
    # Only texts that repeat a window go on to find where.  Equal windows meet
    # by sorting their hashes, whose low bits give way to the position; the
    # full hashes are then compared.
    step = step.selectExpr(
        *names, *counts,
        "if(size(array_distinct(_windows)) = size(_windows), CAST(array() AS array<bigint>), _windows)"
        " AS _windows")
    step = step.selectExpr(
        *names, *counts, "_windows",
        "shiftleft(1L, CAST(ceil(log2(size(_windows) + 1)) AS int)) - 1 AS _low")
    step = step.selectExpr(
        *names, *counts, "_windows", "_low",
        "sort_array(transform(_windows, (h, i) -> (h & ~_low) | i)) AS _sorted")
    step = step.selectExpr(
        *names, *counts,
        "sort_array(transform(filter(_sorted, (k, j) ->"
        " get(_windows, int(k & _low)) <=> get(_windows, int(get(_sorted, j - 1) & _low))"
        " OR get(_windows, int(k & _low)) <=> get(_windows, int(get(_sorted, j + 1) & _low))),"
        " k -> k & _low)) AS _starts")
    # A repeated window covers its three words; overlaps count once.
    repeats = ("aggregate(transform(_starts, (p, j) -> least(3L, coalesce(get(_starts, j + 1) - p, 3L))),"
               " 0L, (total, n) -> total + n)")
    # A generator of one row keeps the optimizer from copying these expressions
    # into filters on the result, where texts would be split once for each word.
    return step.selectExpr(*names, "inline_outer(array(struct("
                           + ", ".join(f"CAST({c} AS bigint) AS {c}" for c in counts)
                           + f", {repeats} AS n_repeat_words)))")


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return F.expr(f"n_words < {MIN_WORDS} OR "
                  f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")


def verdict(rules: Sequence[Rule] = RULES, language: str = "NULL") -> Column:
    """One boolean expression that holds when a row passes every rule.

    ``language`` is SQL for the lower-case language code of a row.
    """
    terms = [f"coalesce(try_divide({r.measure.replace(' / ', ', ')}), 0) BETWEEN {r.low} AND {r.high}"
             if " / " in r.measure else f"{r.measure} BETWEEN {r.low} AND {r.high}" for r in rules]
    terms = [f"({t} OR coalesce({language} NOT IN ({', '.join(map(repr, r.languages))}), false))" if r.languages else t
             for r, t in zip(rules, terms)]
    return F.expr(" AND ".join(terms) or "true")


def judge(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",),
          rules: Sequence[Rule] = RULES, language: str = "lang") -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    Null, empty and very short texts fail; repeated rows are judged one by
    one; an empty table gives no rows.  Rules for some languages only read the
    column ``language``; without it, or where it is null, they hold for all.
    Other columns of ``docs`` outside ``keep`` are not read, so their names
    cannot clash.
    """
    code = F.lower(F.regexp_extract(F.col(f"`{language}`"), "^[^-_]*", 0)) if language in docs.columns else F.lit(None).cast("string")
    return (text_measures(docs.withColumn("_language", code), text, (*keep, "_language"))
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules, "_language"))
            .drop("_language"))


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, language: str = "lang") -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                        F.col(text).alias("_judged"), *[F.col(f"`{c}`").alias("_lang") for c in docs.columns if c == language])
    return judge(whole, "_judged", ("_row",), rules, "_lang").where("kept").select("_row.*")
