"""Secrets in texts: candidates by pattern, false positives by random forest.

Long runs of key-like characters are easy to find, and most are not secrets.
What follows the name of a credential is a candidate whatever its characters,
since passwords can be short or hold any symbol.  A random forest trained on labelled findings judges each candidate by its
length, its character transitions, how much of it dictionary words cover,
whether it is part of a path, and the words next to it.
"""

from __future__ import annotations

import json
import math
import random
import re
import string
from collections import Counter
from typing import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT = 40  # characters read on either side of a candidate
EXAMPLES = 6000  # made-up findings that the default forest is fitted on
MIN_PROBABILITY = 0.5
SHORT = 12  # secrets below this length can be parts of ordinary words

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{12,}={0,2}(?![A-Za-z0-9])")
_NAME = r"(?:secret|token|passw|passphrase|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i[sz]))|bearer|credential)"
_SECRET_WORD = re.compile(_NAME, re.I)
# The name of a credential up to where its value or the value's quote begins.
_NAMED = re.compile(_NAME + r"[\w.-]*\\?[\"'`]?\]?(?:\s*[=:>]+\s*|[ \t]+(?:is[ \t]+)?)", re.I)
_NAMED_END = re.compile(_NAMED.pattern + r"\\?[\"'`]?\Z", re.I)
# A text without any of these has no name of a credential.
_ROOTS = ("secret", "token", "passw", "passphrase", "pwd", "key", "auth", "bearer", "credential")
_QUOTED = re.compile(r"([\"'`])((?:\\.|(?!\1)[^\\\r\n])+)\1|\\([\"'])((?:(?!\\\3)[^\r\n])+)\\\3")
_WORD = re.compile(r"\S+")
_INLINE_WORD = re.compile(r"(?:[^\s\"'`<>]|(?<=\w)[\"'`](?=\w))+")
_PARAMETER = re.compile(r"[^\s\"'`<>&#]+")
_CLOSERS = {")": "(", "]": "[", "}": "{", ">": "<"}
MIN_NAMED = 4  # characters of the shortest value taken after a name
_PLAIN_WORD = re.compile(r"sha-?\d*|md5|commit|digest|checksum|etag|uuid|guid|request|trace|order|phone|version|build", re.I)


class Features:
    """Numbers that describe a candidate, from a word list's statistics."""

    def __init__(self, words: list[str]):
        self.words = {w for w in words if len(w) >= 4 and w.isascii() and w.isalpha()}
        pairs = Counter(a + b for w in self.words for a, b in zip(w, w[1:]))
        firsts = Counter(a for w in self.words for a in w[:-1])
        self.pairs = {p: math.log((n + 1) / (firsts[p[0]] + 26)) for p, n in pairs.items()}

    def __call__(self, value: str, before: str, after: str) -> list[float]:
        low, n = value.lower(), len(value)
        covered, at = 0, 0
        while at < n:
            size = next((k for k in range(min(12, n - at), 3, -1) if low[at:at + k] in self.words), 0)
            covered, at = covered + size, at + (size or 1)
        kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
        counts = Counter(value)
        near = before[-CONTEXT:]
        return [
            float(n),
            sum(self.pairs.get(low[i:i + 2], -8.0) for i in range(n - 1)) / max(1, n - 1),
            sum(a != b for a, b in zip(kind, kind[1:])) / max(1, n - 1),
            -sum(c / n * math.log2(c / n) for c in counts.values()),
            kind.count("d") / n, covered / n,
            float(value.count("/") + (near[-1:] in ("/", "\\")) + near.endswith("://")),
            float(value.count(".") + value.count("-")),
            float(bool(_SECRET_WORD.search(near))), float(bool(_PLAIN_WORD.search(near))),
            float(near[-1:] in ("'", '"', "`") and after[:1] in ("'", '"', "`")),
            float(near.rstrip(" '\"`")[-1:] in ("=", ":")),
            float(bool(_NAMED_END.search(near))),
            sum(not c.isalnum() and c not in "+/_.-=" for c in value) / n,
            float(value[0] in "$<{[(%*" or value[-1] in ")}]")]


def _named_values(text: str) -> list[tuple[int, int]]:
    """Start and end of what follows each name of a credential.

    A name that starts its line holds the whole word after it.  Elsewhere
    quotes and tags end a value, and in a URL the next parameter.
    """
    found: list[tuple[int, int]] = []
    low = text.lower()
    if not any(root in low for root in _ROOTS):
        return found
    for m in _NAMED.finditer(text):
        start = m.end()
        if quoted := _QUOTED.match(text, start):
            start, end = quoted.span(2 if quoted[2] else 4)
        else:
            first = m.start()
            while first and (text[first - 1].isalnum() or text[first - 1] in "_.-"):
                first -= 1
            lead = text[first - 1:first]
            kind = _PARAMETER if lead in ("?", "&") else _WORD if lead in ("", "\n") and "=" in m[0] else _INLINE_WORD
            word = kind.match(text, start)
            if not word:
                continue
            end = word.end()
            # Punctuation of the sentence or call around the value.
            while end > start:
                last = text[end - 1]
                if last in _CLOSERS and text.count(last, start, end) > text.count(_CLOSERS[last], start, end) or last in ",;.":
                    end -= 1
                elif last in _CLOSERS and text[start] == _CLOSERS[last] and last != "}":
                    start, end = start + 1, end - 1
                else:
                    break
        # A value with another name in it, as in a URL, is no single secret.
        while found and found[-1][1] > m.start():
            found.pop()
        if end - start >= MIN_NAMED and "://" not in text[start:end]:
            found.append((start, end))
    return found


def candidates(text: str) -> Iterator[tuple[int, str, str, str]]:
    """Start, value, and the characters before and after each candidate."""
    spans = _named_values(text)
    at, named = 0, len(spans)
    for m in _CANDIDATE.finditer(text):
        start = m.start()
        end = start + len(m[0].rstrip(".-_") if m[0][-1] in ".-_" else m[0])
        while at < named and spans[at][1] <= start:
            at += 1
        if at == named or spans[at][0] >= end:
            spans.append((start, end))
    for start, end in sorted(spans):
        yield start, text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]


def example_findings(spark: SparkSession, words: list[str], n: int = EXAMPLES, seed: int = 7) -> DataFrame:
    """Labelled findings to start with: ``value``, ``before``, ``after``, ``secret``.

    All values are made up from a seeded generator.  Half are credentials of
    common shapes where credentials stand, keys as well as passwords; half are
    look-alikes: checksums, identifiers, numbers, paths, placeholders and the
    plain words of sentences about credentials.  Use reviewed findings of
    your own where you have them.
    """
    r = random.Random(seed)
    plain = [w for w in words if w.isascii() and w.isalpha() and len(w) > 2]
    of = lambda chars, k: "".join(r.choices(chars, k=k))
    hexa, alnum = "0123456789abcdef", string.ascii_letters + string.digits
    prose = lambda: " ".join(r.choices(plain, k=4))
    rows = []
    for k in range(n):
        word, name = r.choice(plain), r.choice(("token", "secret", "password", "api_key", "apikey", "access_key",
                                                "auth_token", "client_secret", "credentials"))
        if k % 2:
            value = r.choice((of(hexa, r.choice((32, 40, 64))), of(alnum, r.randint(16, 48)), "AKIA" + of(string.ascii_uppercase + string.digits, 16),
                              of(alnum + "+/", 40), of(alnum + "_-", r.randint(20, 60)), "ghp_" + of(alnum, 36), "sk_live_" + of(alnum, 24)))
            quote = r.choice(("", '"', "'"))
            before = f"{prose()} {name}{r.choice((' = ', '=', ': ', ':', ' '))}{quote}"
            if r.random() < 0.1:
                before = f"{prose()} Authorization: Bearer "
            elif r.random() < 0.5:
                if r.random() < 0.6:
                    value = r.choice((of(string.ascii_letters, r.randint(8, 32)), of(string.ascii_lowercase, r.randint(10, 24)),
                                      of(alnum + "!@#$%^&*?", r.randint(7, 20)), of(alnum, r.randint(7, 12)),
                                      word.title() + of(string.digits, r.randint(2, 4)) + of("!@#$%*?", r.randint(1, 2))))
                start = r.choice((f"{prose()} {name}", f"{prose()}\n{word.upper()}_{name.upper()}", f"https://{word}.org/{r.choice(plain)}?{name}"))
                quote, before = "", start + "="
                if start.startswith("https") and r.random() < 0.5:
                    rows.append((value.replace("&", "").replace("#", ""), before, f"&{word}=1 {prose()}", 1.0))
                    continue
                if not start.startswith("https") and r.random() < 0.4:
                    quote = r.choice(('"', "'"))
                    before = start + r.choice((" = ", ": ", "=")) + quote
                if start.startswith("https"):
                    value = value.replace("&", "").replace("#", "")
            rows.append((value, before, quote + " " + prose(), 1.0))
            continue
        shape = r.randrange(11)
        before, after = prose() + " ", " " + prose()
        if shape == 0:
            value = of(string.digits, r.randint(12, 20))
        elif shape == 1:
            value, before = of(hexa, r.choice((32, 40, 64))), f"{prose()} {r.choice(('commit', 'sha256', 'md5', 'checksum', 'etag'))}{r.choice((' ', ':', '='))}"
        elif shape == 2:
            value = "-".join(of(hexa, s) for s in (8, 4, 4, 4, 12))
        elif shape == 3:
            value = "/".join(r.choices(plain, k=4)) + of(string.digits, 2)
        elif shape == 4:
            value, before = "_".join(r.choices(plain, k=3)) + of(string.digits, 1), f'{prose()} {name} = "'
            after = '" ' + prose()
        elif shape == 5:
            value = f"{word}-{r.randint(1, 20)}.{r.randint(0, 20)}.{r.randint(0, 99)}-{r.choice(plain)}"
        elif shape == 6:
            value = ".".join(str(r.randint(100, 255)) for _ in range(4))
        elif shape == 7:
            value = r.choice(plain) if r.random() < 0.7 else "_".join(r.choices(plain, k=2))
            value = value if len(value) >= MIN_NAMED else value + word
            before = f"{prose()} {name}{r.choice((' ', ' ', ': ', '=', ' is '))}"
        elif shape == 8:
            low = "_".join(r.choices(plain, k=2))
            value = r.choice(("${%s}" % low.upper(), "$" + low.upper(), "<%s>" % low, "{{%s}}" % low, low + "()", f"{word}.{low}", "*" * r.randint(4, 12),
                              "x" * r.randint(4, 12), "null", "None", "true", "false", "undefined"))
            quote = r.choice(("", '"'))
            before, after = f"{prose()} {name}{r.choice(('=', ' = ', ': '))}{quote}", quote + after
        elif shape == 9:
            value = " ".join(r.choices(plain, k=r.randint(2, 5)))
            before, after = f'{prose()} {name}{r.choice((" ", ": ", " = "))}"', '" ' + prose()
        else:
            value = "".join(w.title() for w in r.choices(plain, k=3)) + str(r.randint(1, 2030))
        rows.append((value, before, after, 0.0))
    table = json.dumps([dict(zip(("value", "before", "after", "secret"), row)) for row in rows])
    return spark.range(1, numPartitions=1).select(F.inline(F.from_json(
        F.lit(table), "array<struct<value:string,before:string,after:string,secret:double>>")))


def read_words(vocabulary_path: str) -> list[str]:
    """Whole words of a word-piece vocabulary file, whose word ends are marked."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    return sorted(w.removesuffix("</w>") for w in vocabulary if w.endswith("</w>"))


def train(findings: DataFrame, words: list[str]) -> RandomForestClassificationModel:
    """Fit the forest on labelled ``value``, ``before``, ``after``, ``secret`` rows."""
    shared = findings.sparkSession.sparkContext.broadcast(words)  # a word list of under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(shared.value)
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(r["value"], r["before"] or "", r["after"] or "") for r in rows], pa.list_(pa.float64())),
                 pa.array([r["secret"] for r in rows], pa.float64())], ["x", "label"])

    rows = (findings.where("value <> '' AND secret IS NOT NULL")
            .select("value", "before", "after", F.col("secret").cast("double").alias("secret"))
            .mapInArrow(run, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label"))
    return RandomForestClassifier(numTrees=40, maxDepth=8, seed=11).fit(rows)


def scan(docs: DataFrame, words: list[str], model: RandomForestClassificationModel, id_col: str = "doc_id",
         text: str = "text", min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Secrets found in whole texts: ``doc_id``, ``start``, ``value``, ``probability``.

    ``start`` counts code points from 0.  Every place of a repeated secret is
    a row; null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(shared.value)
        for batch in batches:
            rows = [(k, start, value, features(value, before, after))
                    for k, t in enumerate(batch.column(1)) for start, value, before, after in candidates(t.as_py() or "")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.string()), pa.array([r[3] for r in rows], pa.list_(pa.float64()))],
                ["id", "start", "value", "x"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
             .mapInArrow(run, f"id {kind}, start bigint, value string, x array<double>"))
    return (model.transform(found.withColumn("features", array_to_vector("x")))
            .select(F.col("id").alias(id_col), "start", "value",
                    vector_to_array("probability")[1].alias("probability"))
            .where(F.col("probability") >= min_probability))


def redact(docs: DataFrame, secrets: DataFrame, mask: str = "[SECRET]", id_col: str = "doc_id") -> DataFrame:
    """Documents with every found secret replaced, other columns unchanged.

    A secret is masked wherever the document repeats it, a short one only
    where no letter or digit touches it, so that longer words stay whole.
    Both tables have ``id_col``; rows where it is null stay as they are.
    ``n_chars``, where there is one, follows the new text.
    """
    # The distinct secrets of one document, longest first, so that none is cut
    # by a shorter one inside it.
    values = secrets.groupBy(id_col).agg(F.expr(
        "transform(sort_array(collect_set(struct(char_length(value) AS n, value)), false), v -> v.value)").alias("_found"))
    alone = r"concat('(?<![A-Za-z0-9])\\Q', replace(v, '\\E', '\\E\\\\E\\Q'), '\\E(?![A-Za-z0-9])')"
    clean = F.expr(f"CASE WHEN _found IS NULL THEN text ELSE aggregate(_found, text, (t, v) ->"
                   f" if(char_length(v) < {SHORT}, regexp_replace(t, {alone}, '{mask}'), replace(t, v, '{mask}'))) END")
    joined = docs.join(values, id_col, "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.expr("if(_found IS NULL, n_chars, char_length(text))"))
    return joined.select(docs.columns)
