"""Personal data in documents, and the words that would give it away.

E-mail addresses, network addresses, card numbers and phone numbers are found by pattern.
Each of them is a protected entity.  A word reveals the entity as far as the two occur in the
same documents more often than by chance: their pointwise mutual information, as a share of
the entity's own information content, is the word's disclosure.  Words that disclose too
much are generalised or removed wherever they stand in a document that holds the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rxsavings.llm.tables import read, written

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
PASSAGE_CHARS = 60
KEY_BUCKETS = 1 << 18
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Each starts where a run of digits starts, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]  # start, place in KINDS, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def personal_spans(text: str | None) -> list[Span]:
    """Spans of all four kinds, by start and then kind; each kind's do not overlap."""
    if not text:
        return []
    spans = [(start, 0, end) for start, end in _emails(text)]
    if any(digit in text for digit in "0123456789"):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def entities(text: str, spans: list[Span]) -> list[tuple[str, int]]:
    """(entity, passage) for each span, the passage being a hash of the text around it.

    Copies of a passage count as one, so copied documents don't make all their words revealing.
    """
    out = set()
    for start, kind, end in spans:
        around = text[max(0, start - PASSAGE_CHARS):end + PASSAGE_CHARS].encode("utf-8", "replace")
        out.add((f"{KINDS[kind]}:{text[start:end].lower()}", int.from_bytes(sha256(around).digest()[:7])))
    return sorted(out)


def term_spans(text: str, terms: dict[str, bool]) -> list[tuple[int, int, bool]]:
    """(start, end, remove) of the words of `text` that are among `terms` and in no personal data."""
    taken = sorted((start, end) for start, _, end in personal_spans(text))
    out, at, upto = [], 0, 0
    for m in _WORD.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            upto, at = max(upto, taken[at][1]), at + 1
        remove = terms.get(m[0].lower()) if m.start() >= upto else None
        if remove is not None:
            out.append((m.start(), m.end(), remove))
    return out


SPANS = "array<struct<kind:string,start:int,end:int>>"
TERMS = "array<struct<start:int,end:int,kind:string,remove:boolean>>"
FOUND = f"doc_id long, version long, spans {SPANS}, entities array<struct<entity:string,passage:long>>"


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        spans = [personal_spans(text) for text in docs.text]
        yield pd.DataFrame({
            "doc_id": docs.doc_id, "version": docs.version,
            "spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found] for found in spans],
            "entities": [[dict(zip(("entity", "passage"), row)) for row in entities(text, found)] if found else []
                         for text, found in zip(docs.text, spans)]})


def _words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def possible(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """`rows` without most of those whose `column` is not among that of `keys`; none of the others is lost.

    Values are compared by a hash with few outcomes, so every task can hold those of `keys`, however
    many there are.  A join that follows has less to sort and send.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(KEY_BUCKETS)).alias("bucket")
    return (rows.withColumn("bucket", bucket).join(F.broadcast(keys.select(bucket).distinct()), "bucket", "left_semi")
            .drop("bucket"))


def disclosures(holders: DataFrame, docs: DataFrame, least: float, passages: int) -> DataFrame:
    """(entity, term, disclosure) of the words that reveal an entity by `least` or more.

    `holders` names the entities of documents (doc_id, entity, passage).  Words count wherever they
    stand in the document, and must go with `passages` different passages about the entity, and most of
    all there are; fewer say little about how the two go together.
    """
    places = holders.select("entity", "passage").distinct().groupBy("entity").agg(F.count("*").alias("of_entity"))
    shared = written(holders.join(places.where(F.col("of_entity") >= passages), "entity"), "shared-entities")
    together = written(
        possible(docs, shared, "doc_id").join(shared, "doc_id")
        .select("entity", "of_entity", "passage", F.explode(_words("text")).alias("term")).where(F.length("term") > 1)
        .distinct().groupBy("entity", "of_entity", "term").agg(F.count("*").alias("together"))
        .where((F.col("together") >= passages) & (2 * F.col("together") > F.col("of_entity"))), "words-of-entities")
    # Counted before they are joined, so that a task sends each word once and not once per document.
    terms = (possible(docs.select(F.explode(_words("text")).alias("term")), together, "term")
             .groupBy("term").agg(F.count("*").alias("of_term")))
    total = F.lit(float(docs.count() + 1))
    mutual = F.log(F.col("together") * total / (F.col("of_entity") * F.greatest("of_term", "together")))
    return (together.join(terms, "term")
            .select("entity", "term", (mutual / F.log(total / F.col("of_entity"))).alias("disclosure"))
            .where(F.col("disclosure") >= least))


def find_personal_data(docs: DataFrame, generalise_from: float = 0.75, remove_from: float = 0.95,
                       passages: int = 3) -> DataFrame:
    """doc_id, spans and terms for every row of `docs`.

    spans holds the kind, start and end (in characters, end exclusive) of all personal data;
    terms holds the words anywhere in the text that disclose it, with kind "term" and whether to
    remove them or only to generalise.  Null and empty texts have none; rows that share a doc_id
    get the terms of all.  Other columns are ignored.
    """
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [term_spans(text, {t["term"]: t["remove"] for t in terms}) for text, terms in zip(part.text, part.terms)]
            yield pd.DataFrame({"doc_id": part.doc_id, "version": part.version, "terms": [
                [{"start": a, "end": b, "kind": TERM, "remove": remove} for a, b, remove in spans] for spans in found]})

    docs = docs.select("doc_id", "text")
    version = F.xxhash64("text").alias("version")
    found = written(docs.select("doc_id", "text", version).mapInPandas(_find, FOUND), "personal-data")
    holders = found.where(F.size("entities") > 0).select("doc_id", F.inline("entities"))
    revealing = written(disclosures(holders, docs, generalise_from, passages), "revealing-words")
    of_doc = (holders.select("doc_id", "entity").distinct().join(revealing, "entity")
              .groupBy("doc_id", "term").agg((F.max("disclosure") >= remove_from).alias("remove"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("term", "remove")).alias("terms")))
    of_doc = written(of_doc, "terms-of-documents")
    terms = (possible(docs.where("text is not null"), of_doc, "doc_id").select("doc_id", "text", version)
             .join(of_doc, "doc_id")
             .mapInPandas(locate, f"doc_id long, version long, terms {TERMS}").dropDuplicates(["doc_id", "version"]))
    return (found.select("doc_id", "version", "spans").join(terms, ["doc_id", "version"], "left")
            .select("doc_id", "version", "spans", F.coalesce("terms", F.array().cast(TERMS)).alias("terms")))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """`docs` with personal data replaced by its kind, as in [email], and the words that
    disclose it replaced by [term] or removed.  Rows without any are unchanged."""
    @F.pandas_udf(StringType())
    def replaced(texts: pd.Series, spans: pd.Series, terms: pd.Series) -> pd.Series:
        out = []
        for text, found, near in zip(texts, spans, terms):
            if found is not None and text:
                parts, done = [], 0
                for s in sorted([*found, *near], key=lambda s: (s["start"], -s["end"])):
                    if s["end"] > done:
                        parts += [text[done:max(done, s["start"])], "" if s.get("remove") else f"[{s['kind']}]"]
                        done = s["end"]
                text = "".join(parts) + text[done:]
            out.append(text)
        return pd.Series(out, dtype=object)

    found = (find_personal_data(docs, **thresholds).where(F.size("spans") > 0).dropDuplicates(["doc_id", "version"])
             .alias("found"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("version")).alias("docs")
    same = F.col("row.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("docs.version") == F.col("found.version"))
    return (rows.join(found, same, "left")
            .select(F.col("row").withField("text", replaced("row.text", "found.spans", "found.terms")).alias("row"))
            .select("row.*"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each kind, a fingerprint of the spans found by
    pattern (SHA-256 in hex of kind:start:end, joined by commas) and the list of all spans."""
    found = find_personal_data(docs)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    order = F.array(*map(F.lit, (*KINDS, TERM)))
    every = F.array_sort(F.concat(*(F.transform(column, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"),
        s["kind"].alias("kind"))) for column in ("spans", "terms"))))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(every).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the personal data in every document of the folder."""
    return personal_data_report(read(spark, tables_dir, "documents"))
