import re
import random

from geopulse.llm.personal_data import find_personal_data, find_spans, luhn, mask_personal_data

# All names and numbers here are made up for the test.
TEXT = "Mail jo.doe@mail.example.org or call +1 (202) 555-0143. Card 4111 1111 1111 1111, host 10.0.0.255."


def plain(text):
    """The four fixed kinds, by their patterns as they read."""
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((*m.span(), "ip"))
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 14, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                out.append((*m.span(), kind))
    return sorted(out)


def test_fixed_kinds_match_their_patterns():
    rng = random.Random(9)
    parts = ["@", ".", "-", "+", " ", "1", "25", "255", "0", "4111111111111111", "a", "b.c", "_", "é", "\n", "(", ")", "%", "256"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        assert sorted(s[:3] for s in find_spans(text) if s[2] not in ("iban", "ssn")) == plain(text), repr(text)
    assert len(plain(TEXT)) == 4


def test_checksums_and_context_decide_the_other_kinds():
    kinds = lambda text: [(text[a:b], k) for a, b, k, _ in find_spans(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32 NOW") == [("GB82 WEST 1234 5698 7654 32", "iban")]
    assert kinds("IBAN GB83 WEST 1234 5698 7654 32") == []
    assert kinds("SSN: 123-45-6789") == [("123-45-6789", "ssn")] and kinds("part 123-45-6789") == []


def test_accounts_behind_other_candidates_are_found():
    accounts = lambda text: [text[a:b] for a, b, k, _ in find_spans(text) if k == "iban"]
    first, second = "GB29 NWBK 6016 1331 9268 19", "DE89 3704 0044 0532 0130 00"
    assert accounts(f"{first} {second}") == [first, second]
    assert accounts(f"{second} {first} {second}") == [second, first, second]
    assert accounts(f"AB12 {second}") == accounts(f"AB12 CD34 {second} AB12") == [second]
    assert accounts(f"{first.replace(' ', '')} {second.replace(' ', '')}") == [first.replace(" ", ""), second.replace(" ", "")]


def test_words_after_a_number_and_before_its_list_count():
    numbers = lambda text: [text[a:b] for a, b, k, _ in find_spans(text) if k == "ssn"]
    assert numbers("123-45-6789 is my SSN") == ["123-45-6789"]
    many = [f"123-45-{n}" for n in range(6000, 6012)]
    for between in (", ", "\n", "\n- ", " and ", "\n7. "):
        assert numbers("SSN: " + between.join(many)) == many
    assert numbers("SSN: 123-45-6789. " + "Other parts of the machine are " * 2 + "123-45-6780") == ["123-45-6789"]


def test_columns_and_odd_rows(spark):
    texts = [TEXT, None, "", "é +12025550143", "a" * 2_000_000 + "@b", "1" * 300_000, "x@" * 100_000]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id long, text string, personal_data string")
    got = {r.id: r.personal_data for r in find_personal_data(df).collect()}
    assert [s.kind for s in got[0]] == ["email", "phone", "card", "ip"]
    assert (got[3][0].start, got[3][0].end) == (2, 14) and not any(got[i] for i in (1, 2, 4, 5, 6))
    hidden = {r.id: r.text for r in mask_personal_data(df).collect()}
    assert hidden[0] == "Mail <email> or call <phone>. Card <card>, host <ip>." and hidden[1] == ""
    assert find_personal_data(df.limit(0)).collect() == []
