"""Personal data, and words that give it away, found and taken out of texts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollbook.llm.common import hash_bitmap, in_bitmap, read_documents, row_key, saved

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
HASHES = pa.list_(pa.int64())
SPANS = "array<struct<kind: string, start: int, end: int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = before = 0
    while (at := text.find("@", max(end, before))) >= 0:
        begin = max(end, before)
        start = begin + len(text[begin:at].rstrip(LOCAL))
        before = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Every email address, IP address, card and phone number, by start, then kind."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def signed_hash(text: str) -> int:
    return xxh64_intdigest(text) - (1 << 63)


def free_terms(text: str) -> Iterator[re.Match]:
    """The words that are not part of an email address; other personal data has no letters."""
    addresses, start, end = emails(text), 0, 0
    for word in TERM.finditer(text):
        while end < word.end():
            start, end = next(addresses, (len(text), len(text)))
        if word.start() < start:
            yield word


def entity_hashes(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    return list({signed_hash(kind + text[start:end].lower()) for kind, start, end in spans})


def term_hashes(text: str) -> list[int]:
    return [signed_hash(w) for w in {w.lower() for w in set(TERM.findall(text))}]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, entities = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = base_spans(text)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            entities.append(entity_hashes(text, found))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(SPAN)), pa.array(entities, HASHES)], ["key", "base", "entities"])


def chosen(lists: pa.ListArray, bitmap: np.ndarray) -> pa.ListArray:
    """Lists of hashes without those that are surely not in the bitmap."""
    values, offsets = lists.flatten(), lists.offsets.to_numpy()
    kept = in_bitmap(bitmap, values.to_numpy())
    ends = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.filter(pa.array(kept)))


def repeated_entities(scanned: DataFrame, n_docs: int, min_texts: int) -> DataFrame:
    """Entities of ``min_texts`` or more different texts, with ``entity_docs`` and its magnitude ``band``."""
    return (
        scanned.select("key.text_hash", F.explode("entities").alias("entity"))
        .groupBy("entity", "text_hash")
        .agg(F.count("*").alias("n"))
        .groupBy("entity")
        .agg(F.sum("n").alias("entity_docs"), F.count("*").alias("n_texts"))
        .where((F.col("n_texts") >= min_texts) & (F.col("entity_docs") < n_docs))
        .select("entity", "entity_docs", F.floor(F.log(32.0, "entity_docs")).cast("int").alias("band"))
    )


def texts_with(docs: DataFrame, scanned: DataFrame, entities: DataFrame, text_col: str) -> DataFrame:
    """Hashes of the ``entities`` and of all words of each different text that has one of them, and its number of ``copies``."""
    send = docs.sparkSession.sparkContext.broadcast
    own = send(hash_bitmap(entities.select("entity")))
    has_own = F.arrow_udf(lambda lists: pa.array(np.diff(chosen(lists, own.value).offsets.to_numpy()) > 0), "boolean")
    wanted = send(hash_bitmap(scanned.where(F.size("entities") > 0).where(has_own("entities")).select("key.text_hash")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(wanted.value, batch.column(0).to_numpy())))
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                found = chosen(pa.array([entity_hashes(text, base_spans(text))], HASHES), own.value)
                if len(found.flatten()):
                    yield pa.RecordBatch.from_arrays([batch.column(0)[i : i + 1], found, pa.array([term_hashes(text)], HASHES)], ["text_hash", "entities", "terms"])

    return (
        docs.select(F.xxhash64(text_col), text_col)
        .mapInArrow(read, "text_hash bigint, entities array<bigint>, terms array<bigint>")
        .groupBy("text_hash")
        .agg(F.first("entities").alias("entities"), F.first("terms").alias("terms"), F.count("*").alias("copies"))
    )


def alike(texts: DataFrame, lists: str, name: str, min_texts: int) -> DataFrame:
    """The values in the ``lists`` of ``min_texts`` or more texts, each with ``met``, which only values of the very same texts share."""
    return (
        texts.select("text_hash", F.explode(lists).alias(name))
        .groupBy(name)
        .agg(F.count("*").alias("n"), F.bit_xor("text_hash").alias("x"), F.bit_xor(F.xxhash64("text_hash")).alias("y"))
        .where(F.col("n") >= min_texts)
        .select(name, F.struct("n", "x", "y").alias("met"))
    )


def term_counts(docs: DataFrame, wanted_terms: DataFrame, text_col: str) -> DataFrame:
    """``term_docs``, the number of documents that have it, for each of the wanted terms at least."""
    wanted = docs.sparkSession.sparkContext.broadcast(hash_bitmap(wanted_terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for text in batch.column(0):
                words.update({w.lower() for w in set(TERM.findall(text.as_py() or ""))})
            hashes = pa.array(map(signed_hash, words), pa.int64())
            if len(hashes):
                found = pa.array(in_bitmap(wanted.value, hashes.to_numpy()))
                yield pa.RecordBatch.from_arrays([hashes, pa.array(words.values(), pa.int64())], ["term", "n"]).filter(found)

    return docs.select(text_col).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("term_docs"))


def disclosing_terms(docs: DataFrame, scanned: DataFrame, text_col: str, min_texts: int, disclosure: float) -> DataFrame:
    """Terms that give an entity away: ``term`` (hash) and ``share``, the greatest found.

    The share is the pointwise mutual information of term and entity over the information
    the entity holds: 1 if the term never stands in a document without it. Counts cover all
    documents, and a term meets an entity wherever in the document the two stand. Pairs met
    in fewer than ``min_texts`` different texts tell too little.

    Only pairs that cannot reach ``disclosure`` are left out before they are counted: even if
    a term stands in every document of an entity, its share is too low once it is in more than
    ``entity_docs * (n_docs / entity_docs) ** (1 - disclosure)`` documents. Entities of like
    frequency (a band) have the limit of their most frequent one.

    Entities of the same texts have equal shares with every term, so one stands for all of
    them; so does one term for all that have the same texts and count. A list of thousands of
    addresses and names, found in a few versions, thus makes a few pairs instead of millions.
    """
    n_docs = scanned.count()
    repeated = saved(repeated_entities(scanned, n_docs, min_texts), "repeated_entities")
    texts = saved(texts_with(docs, scanned, repeated, text_col), "entity_texts")
    entities = repeated.join(alike(texts, "entities", "entity", min_texts), "entity")
    entities = saved(entities.groupBy("met", "entity_docs", "band").agg(F.min("entity").alias("entity")), "entities_apart")
    met_terms = saved(alike(texts, "terms", "term", min_texts), "met_terms")
    counted = saved(met_terms.join(term_counts(docs, met_terms.select("term"), text_col), "term"), "term_counts")
    terms = saved(counted.groupBy("met", "term_docs").agg(F.min("term").alias("term")), "terms_apart")
    bands = []
    for band, most in entities.groupBy("band").agg(F.max("entity_docs")).collect():
        limit = most * (n_docs / most) ** (1 - disclosure) * (1 + 1e-9)
        own, near = entities.where(F.col("band") == band).select("entity"), terms.where(F.col("term_docs") <= limit).select("term")
        bands.append((band, hash_bitmap(own), hash_bitmap(near)))
    wanted = docs.sparkSession.sparkContext.broadcast(bands)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, own, near in wanted.value:
                columns = [pa.array([band] * len(batch), pa.int32()), batch.column(0), chosen(batch.column(1), own), chosen(batch.column(2), near)]
                yield pa.RecordBatch.from_arrays(columns, ["band", "copies", "entities", "terms"])

    pairs = (
        texts.select("copies", "entities", "terms")
        .mapInArrow(select, "band int, copies bigint, entities array<bigint>, terms array<bigint>")
        .select("band", "copies", "terms", F.explode("entities").alias("entity"))
        .select("band", "copies", "entity", F.explode("terms").alias("term"))
        .groupBy("band", "entity", "term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("n_texts"))
        .where(F.col("n_texts") >= min_texts)
    )
    held = F.log(F.lit(n_docs) / F.col("entity_docs"))
    shared = F.log(F.col("together") / F.col("term_docs") * n_docs / F.col("entity_docs"))
    return (
        pairs.join(entities.drop("met"), ["band", "entity"])
        .join(terms, "term")
        .groupBy("met", "term_docs")
        .agg(F.max(shared / held).alias("share"))
        .where(F.col("share") >= disclosure)
        .join(counted, ["met", "term_docs"])
        .select("term", "share")
    )


def find_private(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_texts: int = 3,
    disclosure: float = 0.9,
    removal: float = 0.99,
) -> DataFrame:
    """Spans of personal data and of words that disclose it, for each row of ``docs``.

    Returns ``key`` (the row's :func:`~rollbook.llm.common.row_key`), ``base`` (email, ip,
    card and phone spans) and ``terms`` (spans of kind ``general`` or ``removed``), all in
    code points with exclusive ends. A word is disclosing if, over the whole corpus, its
    presence in a document carries ``disclosure`` or more of an entity's information; from
    ``removal`` on it is to be removed, below that generalised. Words inside an email address
    go with the address and have no spans of their own. See :func:`sanitised`.

    Null and empty texts have no spans. Repeated rows count as documents and get equal
    results. Columns other than the two named ones are not read.
    """
    key = row_key(id_col, text_col).alias("key")
    key_type = docs.select(key).schema["key"].dataType.simpleString()
    scanned = saved(
        docs.select(key, text_col).mapInArrow(scan, f"key {key_type}, base {SPANS}, entities array<bigint>"),
        "personal_data",
    )
    terms = saved(disclosing_terms(docs, scanned, text_col, min_texts, disclosure), "disclosing_terms")
    wanted = docs.sparkSession.sparkContext.broadcast(hash_bitmap(terms.select("term")))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                words = list(set(TERM.findall(text)))
                hashes = pa.array([signed_hash(w.lower()) for w in words], pa.int64())
                disclosing = {words[j]: hashes[j].as_py() for j in in_bitmap(wanted.value, hashes.to_numpy()).nonzero()[0]}
                if disclosing:
                    spans = [(disclosing[m[0]], *m.span()) for m in free_terms(text) if m[0] in disclosing]
                    found += spans
                    rows += [i] * len(spans)
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.int32()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], ["key", "term", "start", "end"])

    kind = F.when(F.col("share") >= removal, "removed").otherwise("general")
    placed = (
        docs.select(key, text_col)
        .mapInArrow(locate, f"key {key_type}, term bigint, start int, end int")
        .join(terms, "term")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", kind.alias("kind")))).alias("terms"))
        .select("key", F.transform("terms", lambda t: F.struct(t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end"))).alias("terms"))
    )
    return scanned.join(placed, "key", "left").select("key", "base", F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def sanitised(text: Column, base: Column, terms: Column) -> Column:
    """The text with personal data and general terms named by kind and removed terms gone."""

    def clean(texts: pa.Array, bases: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for text, own, more in zip(texts.to_pylist(), bases.to_pylist(), others.to_pylist(), strict=True):
            parts, at = [], 0
            for span in sorted((own or []) + (more or []), key=lambda s: (s["start"], -s["end"])):
                if span["end"] > at:
                    parts += [text[at : max(at, span["start"])], "" if span["kind"] == "removed" else f"<{span['kind']}>"]
                    at = span["end"]
            out.append(None if text is None else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return F.arrow_udf(clean, "string")(text, base, terms)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of personal data for each row of ``documents``."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    order = lambda s: F.struct(s["start"], F.when(rank(s) > 0, rank(s)).otherwise(9), s["end"], s["kind"])
    merged = F.sort_array(F.transform(F.concat("base", "terms"), order))
    every = F.transform(merged, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_private(read_documents(spark, tables)).select(
        F.col("key.id").alias("doc_id"), *map(count, KINDS), F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(every).alias("spans")
    )
