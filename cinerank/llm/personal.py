"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strictly written ones are found by rule.  A character tagger learns from them, and from
the same values in looser notations, what personal data and its surroundings look like,
and adds spans that the rules miss: a phone number without country code, a card number
with dots.  Every kind holds a digit or an @, so the tagger only reads text around those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinerank.llm.tables import read_documents, small_arrow_batches
from cinerank.llm.tagger import PADDING, STRIDE, WINDOW, Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]+")


def digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def is_ip(text: str) -> bool:
    parts = re.findall(r"[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def is_card(text: str) -> bool:
    """13 to 19 digits that pass the Luhn check."""
    found = digits(text)[::-1]
    doubled = [sum(divmod(2 * d, 10)) for d in found[1::2]]
    return 13 <= len(found) <= 19 and (sum(found[::2]) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the name before it and on over a domain with a dot."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def ruled_spans(text: str) -> list[Span]:
    """Strictly written personal data, by kind, then start; spans of one kind don't overlap."""
    if not TRIGGER.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern, valid in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and @ signs, wide enough for the tagger's windows."""
    found: list[tuple[int, int]] = []
    for m in TRIGGER.finditer(text):
        start, end = max(0, m.start() - STRIDE), min(len(text), m.end() + STRIDE)
        if found and start <= found[-1][1]:
            start = found.pop()[0]
        found.append((start, end))
    return found


def _loosely(kind: str, value: str, rng: np.random.Generator) -> str:
    """The same value in a notation that the rules don't accept."""
    if kind == "email":
        return value.replace("@", " @ ")
    if kind == "ip":
        return value.replace(".", (" . ", "-", ":")[rng.integers(3)])
    if kind == "card":
        return re.sub(r"(.{4})(?=.)", (r"\1.", r"\1/")[rng.integers(2)], "".join(map(str, digits(value))))
    local = "".join(map(str, digits(value)))[-10:]
    style = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}")[rng.integers(4)]
    return style.format(local[:3], local[3:6], local[6:])


def _not_personal(rng: np.random.Generator) -> str:
    """Made-up numbers that are nobody's: a date, an amount, a version, a time, a key."""
    n = [int(x) for x in rng.integers(1, 100, 4)]
    return (f"{1950 + n[0]}-{n[1] % 12 + 1:02}-{n[2] % 28 + 1:02}", f"{n[0]},{n[1]:03}.{n[2]:02}",
            f"v{n[0]}.{n[1]}.{n[2]}", f"{n[0] % 24:02}:{n[1] % 60:02}", rng.bytes(12).hex(), f"{n[0]}{n[1]}{n[2]}{n[3]}",
            )[rng.integers(6)]


def training_windows(texts: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags from texts whose ruled spans are the labels.

    Tag 0 is outside; each kind has one tag for a span's first character and one for the
    rest.  Each labelled value also appears in a loose notation and, unlabelled, replaced by
    a number that is not personal.
    """
    rng, windows, tags = np.random.default_rng(seed), [], []
    for text in texts:
        for kind, start, end in ruled_spans(text):
            for value, tag in ((text[start:end], 1), (_loosely(kind, text[start:end], rng), 1), (_not_personal(rng), 0)):
                lead = int(rng.integers(0, STRIDE))
                before = text[max(0, start - lead):start]
                part = (before + value + text[end:end + WINDOW])[:WINDOW]
                window, label = np.full(WINDOW, PADDING), np.zeros(WINDOW, np.int64)
                window[:len(part)] = symbols(part)
                if tag:
                    label[len(before):len(before) + len(value)] = 2 * KINDS.index(kind) + 2
                    label[len(before)] -= 1
                windows.append(window)
                tags.append(label)
    return np.array(windows).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def train_tagger(docs: DataFrame, scanned: int = 50_000, values: int = 500) -> Tagger | None:
    """A tagger fitted on the surroundings of at most ``values`` ruled spans.

    They come from about ``scanned`` documents, chosen by a hash of doc_id.  Without any
    ruled span there is nothing to learn from and no tagger.
    """
    small_arrow_batches(docs.sparkSession)
    rate = min(1.0, scanned / max(1, docs.count()))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text[max(0, a - STRIDE):b + WINDOW] for text in batch.column(0).to_pylist()
                     for _, a, b in ruled_spans(text) if b - a <= STRIDE + 8]
            yield pa.RecordBatch.from_pydict({"text": pa.array(found, pa.string())})

    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000
    texts = (docs.filter(chosen & F.col("text").isNotNull()).select("text").mapInArrow(surroundings, "text string")
             .orderBy(F.xxhash64("text"), "text").limit(values).collect())
    windows, tags = training_windows([r["text"] for r in texts])
    return Tagger.new(2 * len(KINDS) + 1).fit(windows, tags, epochs=6, batch=48) if len(windows) else None


def _tagged(tags: np.ndarray) -> Iterator[Span]:
    starts = np.flatnonzero((tags > 0) & ((tags % 2 == 1) | (np.diff((tags + 1) // 2, prepend=0) != 0)))
    for start in starts:
        kind = (tags[start] + 1) // 2
        inside = np.flatnonzero(tags[start + 1:] != 2 * kind)
        yield KINDS[kind - 1], int(start), int(start + 1 + (inside[0] if len(inside) else len(tags) - start - 1))


def _plausible(kind: str, text: str, start: int, end: int) -> bool:
    """What the tagger adds has to be whole numbers and hold up as its kind, whatever its notation."""
    if text[max(0, start - 1):start + 1].isdecimal() and start or text[end - 1:end + 1].isdecimal() and end < len(text):
        return False
    value = text[start:end]
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+\s?@\s?[^\s@]+\s?\.\s?[^\s@]+", value))
    if re.search(r"[^\W\d_]", value):
        return False
    return {"ip": is_ip, "card": is_card, "phone": is_phone}[kind](value)


def spans_of(texts: list[str | None], tagger: Tagger | None) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, ruled) for each text, by kind, then start.

    Ruled spans always stay; what the tagger adds overlaps none of them.
    """
    found = [[(*span, True) for span in ruled_spans(text or "")] for text in texts]
    places = [(i, a, b) for i, text in enumerate(texts) if text for a, b in regions(text)] if tagger else []
    for (i, a, _), tags in zip(places, tagger.best_tags([texts[i][a:b] for i, a, b in places]) if places else []):
        for kind, start, end in _tagged(tags):
            start, end = start + a, end + a
            if _plausible(kind, texts[i], start, end) and all(end <= s or e <= start for _, s, e, _ in found[i]):
                found[i].append((kind, start, end, False))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


SPANS = "array<struct<kind:string,start:int,end:int,ruled:boolean>>"


def personal_spans(spark: SparkSession, tagger: Tagger | None, text: Column) -> Column:
    """Spans of personal data in each whole text, in characters, ``end`` exclusive; none for null."""
    small_arrow_batches(spark)
    shared = spark.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("ruled", pa.bool_())]))

    @arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "ruled")
        return pa.array([[dict(zip(names, s)) for s in spans] for spans in spans_of(texts.to_pylist(), shared.value)], kind)

    return find(text)


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; all else stays.

    Of overlapping spans the first is named and all of their text is replaced.
    """
    small_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        masked = []
        for text, spans in zip(values := texts.to_pylist(), spans_of(values, shared.value)):
            parts, at = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            masked.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(masked, pa.string())

    return docs.withColumn("text", mask("text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and checksum of ruled spans, and all spans."""
    docs = read_documents(spark, data_dir)
    found = docs.select("doc_id", personal_spans(spark, train_tagger(docs), F.col("text")).alias("found"))
    ruled = F.filter("found", lambda s: s["ruled"])
    count = lambda kind: F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(ruled), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
