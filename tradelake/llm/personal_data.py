"""Finding and masking personal data, with patterns learned from the corpus itself.

Fixed rules find e-mail addresses, IP addresses, card numbers and phone numbers.  Together with bank accounts whose check
digits are right and long keys, which their form gives away too, these are the seeds of a bootstrap: the words around them are
lexical patterns.  Patterns that keep company with known identifiers reveal unseen ones in the same surroundings, and those in
turn vouch for the other patterns around them, round after round, until a round finds nothing new.

Patterns meet the places they may explain in Spark joins, so their number is not limited.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tradelake.llm.text import read_table, staged

KINDS = ("email", "ip", "card", "phone")
LEARNED = "id"
# A pattern must surround so many distinct trusted identifiers, and be this reliable.
MIN_INSTANCES = 3
MIN_SCORE = 0.7
# A pattern is specific if identifiers stand at this share of the places where its words occur.
SPECIFIC = 0.5
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and the look-behind give the plain patterns' matches in linear time.  Patterns start with a digit, which
# the regex engine finds much faster than a look-behind.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_FROM_DIGIT = re.compile(r"[0-9]\S*")
_AROUND = " \t\r\n.,;:!?\"'()[]{}<>"
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_KEY = re.compile(r"(?=[0-9a-f]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT = 100
_CONTEXT_WORDS = 3
# Bits that tell which words may be a pattern's while the texts are read.
_FILTER_BITS = 2**22
# Words are hashed in blocks of about so many bytes.
_BLOCK = 2**18
# Stands between two texts as a word that no UTF-8 text holds, so that no sequence of words reaches from one into the other.
_BETWEEN = b"\n\xff\n"
_IN_WORD = np.array([b >= 128 or 97 <= b <= 122 for b in range(256)])
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)
# Copies of one text are dealt over so many join keys.
_SALTS = 32


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each @ in turn, so long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the fixed rules find, by kind and then position."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _context(text: str, start: int, end: int) -> list[str]:
    """The patterns around a span: the nearest one to three words before it (``< word``) and after it (``> word``)."""
    low, high = max(0, start - _CONTEXT), min(len(text), end + _CONTEXT)
    # A word that the window cuts is left out.
    before = [m[0].lower() for m in _WORD.finditer(text, low, start) if m.start() > low or not low or not text[low - 1].isalpha()]
    after = [m[0].lower() for m in _WORD.finditer(text, end, high) if m.end() < high or high == len(text) or not text[high].isalpha()]
    left = ["< " + " ".join(before[-n:]) for n in range(1, min(_CONTEXT_WORDS, len(before)) + 1)]
    return left + ["> " + " ".join(after[:n]) for n in range(1, min(_CONTEXT_WORDS, len(after)) + 1)]


def unknown_identifiers(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Words of at least 8 characters, 3 of them digits, that no known span touches."""
    taken = sorted((a, b) for _, a, b in known)
    found, i = [], 0
    for m in _FROM_DIGIT.finditer(text):
        begin = m.start()
        while begin and not text[begin - 1].isspace():
            begin -= 1
        whole = text[begin : m.end()]
        word = whole.strip(_AROUND)
        if len(word) >= 8 and len(_digits(word)) >= 3:
            start = begin + whole.index(word)
            end = start + len(word)
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if i == len(taken) or taken[i][0] >= end:
                found.append((start, end))
    return found


def known_by_form(word: str) -> bool:
    """Whether a word is a bank account number with right check digits, or a key of at least 32 hexadecimal digits, both figures and letters."""
    if _ACCOUNT.fullmatch(word):
        return int("".join(str(int(c, 36)) for c in word[4:] + word[:4])) % 97 == 1
    return _KEY.fullmatch(word) is not None


def _text_key(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=16).hexdigest()


_MENTION = "text_key string, start bigint, end bigint, instance string, seed boolean, known boolean, patterns array<string>"


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifiers with their patterns: whether they are seeds, and ``known`` by the fixed rules."""
    names = [c.split()[0] for c in _MENTION.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.list_(pa.string())]
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            known = known_spans(text)
            spans = [(a, b, True) for _, a, b in known] + [(a, b, False) for a, b in unknown_identifiers(text, known)]
            key = _text_key(text) if spans else None
            for a, b, by_rule in spans:
                instance = hashlib.blake2b(text[a:b].lower().encode(), digest_size=8).hexdigest()
                rows.append((key, a, b, instance, by_rule or known_by_form(text[a:b]), by_rule, _context(text, a, b)))
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _lower_words(text: str) -> bytes:
    """The text's words in lower case, with ASCII characters that are not lower-case letters between them."""
    return (text if text.isascii() else "\n".join(_WORD.findall(text))).lower().encode()


def _word_hashes(words: bytes) -> np.ndarray:
    """A hash for each of the words that :func:`_lower_words` gives: its bytes as the coefficients of a polynomial."""
    data = np.frombuffer(words, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(data), x, np.uint64))) for x in (_BASE, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(data * up[:-1]))
    return (sums[ends] - sums[starts]) * down[starts]


def _sequence_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` consecutive words, from the words' hashes."""
    total = np.full(max(0, len(h) - n + 1), n, np.uint64)
    for i in range(n):
        total = (total ^ h[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _pattern_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [int(_sequence_hashes(_word_hashes(p[2:].encode()), p.count(" "))[0]) for p in batch.column("pattern").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("pattern"), pa.array(hashes, pa.int64())], names=["pattern", "words"])


def _blocks(texts: pa.Array) -> Iterator[bytes]:
    """The words of all texts, in blocks of whole texts with at least ``_BLOCK`` bytes."""
    block, size = [], 0
    for value in texts:
        block.append(_lower_words(value.as_py() or ""))
        size += len(block[-1])
        if size >= _BLOCK:
            yield _BETWEEN.join(block)
            block, size = [], 0
    yield _BETWEEN.join(block)


def _occurring(wanted):
    """How often the ``wanted`` words occur in each batch of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for block in _blocks(batch.column("text")):
                words = _word_hashes(block)
                for n in range(1, _CONTEXT_WORDS + 1):
                    hashes = _sequence_hashes(words, n)
                    hits.append(hashes[wanted.value[hashes & (_FILTER_BITS - 1)]])
            found, times = np.unique(np.concatenate(hits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], names=["words", "times"])

    return run


def with_specificity(patterns: DataFrame, mentions: DataFrame, docs: DataFrame) -> DataFrame:
    """``patterns`` with ``specific``: whether identifiers stand at the share ``SPECIFIC`` of all places in ``docs`` where their words occur."""
    hashed = staged(patterns.select("pattern").mapInArrow(_pattern_hashes, "pattern string, words bigint"), "pattern-words")
    # At most as many rows as the filter has bits.
    bits = hashed.select(F.col("words").bitwiseAND(F.lit(_FILTER_BITS - 1)).alias("bit")).distinct().collect()
    wanted = np.zeros(_FILTER_BITS, bool)
    wanted[[r.bit for r in bits]] = True
    counted = docs.select("text").mapInArrow(_occurring(docs.sparkSession.sparkContext.broadcast(wanted)), "words bigint, times bigint")
    times = counted.groupBy("words").agg(F.sum("times").alias("times"))
    held = mentions.select(F.explode("patterns").alias("pattern")).groupBy("pattern").agg(F.count("*").alias("held"))
    shares = hashed.join(times, "words").join(held, "pattern").select("pattern", (F.col("held") / F.col("times") >= SPECIFIC).alias("specific"))
    return patterns.join(shares, "pattern")


def _sides() -> list[Column]:
    """The best trust among the patterns before and after an identifier."""
    return [F.coalesce(F.max(F.when(F.col("pattern").startswith(c), F.col("trust"))), F.lit(0.0)).alias(n) for c, n in (("<", "left"), (">", "right"))]


def learn_patterns(mentions: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Patterns around at least ``MIN_INSTANCES`` trusted identifiers: ``pattern`` and ``trust``.

    Seeds are trusted.  In each round a pattern's trust is the share of trusted ones among the distinct identifiers it
    surrounds (with one unknown added), and an identifier is discovered if the patterns on its two sides, taken as
    independent evidence, reach ``min_score``.  Rounds go on as long as they discover more.  Without seeds there are no patterns.
    """
    places = mentions.select("instance", "seed", F.explode("patterns").alias("pattern"))
    graph = staged(places.groupBy("instance", "pattern").agg(F.max("seed").alias("seed")), "pattern-graph")
    trusted, discovered = graph.withColumn("trusted", F.col("seed")), 0
    while True:
        counts = trusted.groupBy("pattern").agg(F.count_if("trusted").alias("n"), F.count("*").alias("of"))
        patterns = counts.filter(F.col("n") >= MIN_INSTANCES).select("pattern", (F.col("n") / (F.col("of") + 1)).alias("trust"))
        patterns = staged(patterns, "pattern-scores")
        sides = graph.filter("not seed").join(patterns, "pattern").groupBy("instance").agg(*_sides())
        new = staged(sides.filter(1 - (1 - F.col("left")) * (1 - F.col("right")) >= min_score).select("instance", F.lit(True).alias("new")), "discovered")
        before, discovered = discovered, new.count()
        if discovered <= before:
            return patterns
        trusted = graph.join(new, "instance", "left").withColumn("trusted", F.col("seed") | F.coalesce("new", F.lit(False)))


def learned_spans(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Per text with discovered identifiers its ``text_key`` and their ``learned`` spans.

    An identifier counts if one specific pattern around it is trusted, or the mean of its two sides is.
    """
    mentions = staged(docs.select("text").mapInArrow(_mentions, _MENTION), "mentions")
    patterns = staged(with_specificity(learn_patterns(mentions), mentions, docs), "patterns")
    unknown = mentions.filter("not known").select("text_key", "start", "end", F.explode("patterns").alias("pattern"))
    alone = F.max(F.col("specific") & (F.col("trust") >= min_score)).alias("alone")
    good = unknown.join(patterns, "pattern").groupBy("text_key", "start", "end").agg(alone, *_sides())
    good = good.filter(F.col("alone") | ((F.col("left") + F.col("right")) / 2 >= min_score))
    span = F.struct(F.lit(LEARNED).alias("kind"), "start", "end")
    return good.groupBy("text_key").agg(F.sort_array(F.collect_list(span)).alias("learned"))


def _find(schema: pa.Schema):
    """Adds the known spans, and the key under which a text's learned spans are found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, keys = [], []
            for i, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                spans = known_spans(text)
                known.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                # Texts without candidates get keys that match nothing and spread over all tasks.
                keys.append(f"{_text_key(text)}-{i % _SALTS}" if unknown_identifiers(text, spans) else f"-{i}")
            columns = {"known": known, "__key": keys}
            arrays = [pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def _mask(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(s["kind"], s["start"], s["end"]) for s in k + m] for k, m in zip(batch.column("known").to_pylist(), batch.column("learned").to_pylist())]
            texts = [masked(t, s) if t and s else t for t, s in zip(batch.column("text").to_pylist(), spans)]
            arrays = [pa.array(texts, f.type) if f.name == "text" else batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans, the first one names all."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), mask: bool = False) -> DataFrame:
    """Per row of ``docs``: the ``keep`` columns, and the spans ``known`` rules and ``learned`` patterns find.

    Spans are in code points, end exclusive.  Null and empty texts have none.  With ``mask``, a ``text`` in ``keep`` has its spans
    replaced.  Repeated rows each give a row; no rows give none.
    """
    learned = learned_spans(docs).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    learned = learned.select(F.concat_ws("-", "text_key", "salt").alias("__key"), "learned")
    empty = F.array().cast(_SPANS)
    source = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = source.select(*keep, empty.alias("known"), F.lit("").alias("__key")).schema
    found = source.mapInArrow(_find(to_arrow_schema(schema)), schema).join(learned, "__key", "left")
    found = found.select(*keep, "known", F.coalesce(F.col("learned").cast(_SPANS), empty).alias("learned"))
    return found.mapInArrow(_mask(to_arrow_schema(found.schema)), found.schema) if mask and "text" in keep else found


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; all rows and columns stay."""
    others = [c for c in docs.columns if c != "text"]
    inner = docs.select(F.struct(*others).alias("doc"), "text")
    found = find_personal_data(inner, keep=("doc", "text"), mask=True)
    return found.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def _listed(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.col("known.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed("known").cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("known", "learned")).alias("spans"),
    )
