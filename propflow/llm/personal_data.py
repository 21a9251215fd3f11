"""Find personal data: patterns propose, checksums confirm, context adjusts the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propflow.llm.words import slices

#: Found by pattern and checksum alone.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_phone")
#: How sure a confirmed span of each kind is without any context.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_phone": 0.3}
#: Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "email": ("mail", "contact"), "ip": ("ip", "host", "server", "address"), "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"), "iban": ("iban", "account", "bank"),
    "national_phone": ("phone", "tel", "call", "mobile", "fax"),
}
CONTEXT_CHARS, CONTEXT_BONUS, LEAST_SCORE = 40, 0.3, 0.5

LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match begins inside a run of digits, so only the first digit of each is tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an account number by country; others may have any length.
IBAN_LENGTHS = {code: size for size, codes in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for code in codes.split()}
NATIONAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0[0-9]{2,4}\)?[ /-][0-9](?:[ -]?[0-9]){4,8}(?![0-9])")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, found from their @ signs in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        name = text[end:at]
        start = end + len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = at + 1
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", end)


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Accounts with a right checksum, without capitals or digits that follow after a space."""
    match = IBAN.search(text)
    while match:
        start, stop = match.span()
        ends = [stop, *(i for i in range(stop - 1, start, -1) if text[i] == " ")]
        tries = [(end, text[start:end].replace(" ", "")) for end in ends]
        tries.sort(key=lambda t: len(t[1]) != IBAN_LENGTHS.get(t[1][:2]))  # the country's own length first
        end = next((end for end, iban in tries if len(iban) >= 15 and mod_97(iban)), None)
        if end:
            yield start, end
        match = IBAN.search(text, end or start + 1)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in code points, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    found += [("iban", *span) for span in ibans(text)]
    found += [("national_phone", *m.span()) for m in NATIONAL_PHONE.finditer(text)]
    out = []
    for kind, start, end in found:
        before = text[max(0, start - CONTEXT_CHARS):start].lower()
        score = min(1.0, SCORES[kind] + CONTEXT_BONUS * any(word in before for word in CONTEXT[kind]))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            out.append((kind, start, end, score))
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): for each document its spans with kind, start, end (code points, end exclusive) and score.

    Base kinds are kept whatever their score; the others need a score of at
    least ``LEAST_SCORE``. A null text has no spans. Rows are treated one by
    one, so repeated rows and null ids stay as they are; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "score")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int32(), pa.int32(), pa.float64())))))
        for part in slices(batches, "text", 8 << 20):
            spans = [[dict(zip(names, s)) for s in find_spans(t)] if (t := x.as_py()) else [] for x in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, spans {SPANS}")


def describe_spans(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_digests(found: DataFrame) -> DataFrame:
    """Counts of each base kind and the digest of their spans, for each document."""
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[of_kind(k) for k in BASE_KINDS], F.sha2(describe_spans(base), 256).alias("base_sha256"),
                        describe_spans(F.col("spans")).alias("spans"))
