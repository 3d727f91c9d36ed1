"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail and IP addresses, card numbers and phone numbers are found by fixed
patterns. Bank accounts (IBAN, mod-97) and social-security numbers come on top;
the latter have no checksum and need a telling word nearby.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import text_of

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Kinds that are reported whatever their score.
ALWAYS = KINDS[:4]
#: Other spans need this score.
LEAST_SCORE = 0.5
#: Score of a span by itself, and words that raise it by ``NEARBY`` when they stand up to ``REACH`` characters before or after it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
WORDS = {
    "email": re.compile(r"e-?mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|master|credit|pay", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank", re.I),
    "ssn": re.compile(r"\bssn\b|social.security", re.I),
}
NEARBY, REACH = 0.3, 40
#: What stands between numbers of a list: no letters or digits but for one short word or item number.
BETWEEN = re.compile(r"\W*(?:\w{1,3}\W+)?")

# Possessive quantifiers and the look-behind leave the matches as they are and keep long runs from being read again and again.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an account by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ outwards."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return spans


def accounts_in(text: str, free: int, end: int, of_known_length: bool) -> list[tuple[int, int]]:
    """Bank accounts between two places. What follows one, or the start of a candidate that fails, is searched again."""
    spans = []
    while m := IBAN.search(text, free, end):
        free, whole = m.start() + 1, m[0].split(" ")
        for parts in range(len(whole), 0, -1):  # words in capitals may follow the number
            account = "".join(whole[:parts])
            fits = len(account) == IBAN_LENGTHS.get(account[:2]) if of_known_length else 15 <= len(account) <= 34
            if fits and mod_97(account):
                free = m.start() + len(" ".join(whole[:parts]))
                spans.append((m.start(), free))
                break
    return spans


def accounts(text: str) -> list[tuple[int, int]]:
    """Bank accounts; those as long as their country's go first, since one in 97 wrong candidates passes the checksum."""
    if not IBAN.search(text):
        return []
    known = accounts_in(text, 0, len(text), True)
    gaps = zip([0, *(end for _, end in known)], [*(start for start, _ in known), len(text)])
    return known + [span for gap in gaps for span in accounts_in(text, *gap, False)]


def digits_of(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, kind and score of all personal data in a text, by start and then kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    found += [
        (*m.span(), "ip")
        for m in IP.finditer(text)
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))
    ]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 14 <= len(d := digits_of(m)) <= 19 and luhn(d)]
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m)) <= 15]
    found += [(*span, "iban") for span in accounts(text)]
    found += [(*m.span(), "ssn") for m in SSN.finditer(text)]
    scored, listed = [], {}
    for start, end, kind in sorted(found, key=lambda s: (s[0], KINDS.index(s[2]))):
        near = any(map(WORDS[kind].search, (text[max(0, start - REACH) : start], text[end : end + REACH])))
        before = listed.get(kind, start)  # the next number of a list shares the words near the one before it
        if near or 0 < start - before <= REACH and BETWEEN.fullmatch(text, before, start):
            near, listed[kind] = True, end
        score = round(min(1.0, SCORES[kind] + NEARBY * near), 2)
        if kind in ALWAYS or score >= LEAST_SCORE:
            scored.append((start, end, kind, score))
    return scored


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())])


def spans_of(texts: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("start", "end", "kind", "score"), s)) for s in find_spans(t.as_py())] for t in texts], pa.list_(SPAN))


def masked(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        text, parts, free = text.as_py(), [], 0
        for start, end, kind, _ in find_spans(text):
            if start >= free:
                parts += [text[free:start], f"<{kind}>"]
            free = max(free, end)
        out.append("".join([*parts, text[free:]]))
    return pa.array(out, pa.string())


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``personal_data``: start, end (exclusive, in code points), kind and score of each span.

    Null and empty texts have no spans. A column of that name is replaced.
    """
    found = F.arrow_udf(spans_of, "array<struct<start: int, end: int, kind: string, score: double>>")
    return df.withColumn("personal_data", found(text_of(text)))


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with each span in ``text`` replaced by its kind, such as ``<email>``; null becomes empty."""
    return df.withColumn(text, F.arrow_udf(masked, "string")(text_of(text)))
