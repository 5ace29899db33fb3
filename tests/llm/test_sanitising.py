"""Tests for detecting and redacting PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import row_multiset, rows
from tests.llm.corpora import LONG_TEXT, make_corpus
from tripmart.llm import queries
from tripmart.llm.personal_data import find_entities
from tripmart.llm.sanitising import sanitise

FRAGMENTS = [
    *"a@.+-( _é\N{GRINNING FACE}",
    "b.c",
    "1",
    "256",
    "0001",
    "10.0.",
    "4111 1111 1111 1111",
    "+1 555 0100",
]


def reference_entities(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        digits = extract_digits(value)
        doubled = "".join(str(2 * digit) for digit in digits[-2::-2])
        return (
            13 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(extract_digits(doubled))) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_find_entities_matches_reference_regexes(text):
    assert find_entities(text) == reference_entities(text)


def test_find_entities_scans_long_runs_in_linear_time():
    assert (
        find_entities("a" * 10**6 + "@ " + "7" * 10**6 + ".1.1.1 a@b.c_d@e.f")[1].end
        == 2 * 10**6 + 20
    )


def test_generalises_or_redacts_quasi_identifiers_and_preserves_other_texts(spark):
    pii_texts = [
        f"Ask Marlowe Zyx in the {place} at pm@example.com"
        for place in ("hall", "yard", "shop")
    ]
    clean_texts = [
        f"Ask in the market, hall, yard or shop at {hour}" for hour in range(40)
    ]
    duplicate_texts = ["Quorn wrote from 10.0.0.1"] * 5
    result_df = sanitise(
        make_corpus(spark, enumerate(pii_texts + clean_texts + duplicate_texts))
    )
    actual = {
        doc_id: fields
        for doc_id, *fields in rows(result_df, "doc_id", "spans", "sanitised")
    }
    expected_spans = [("email", 31, 45), ("term", 4, 11), ("term", 12, 15)]
    assert actual[0] == [expected_spans, "Ask mar* [REMOVED] in the hall at [EMAIL]"]
    assert [actual[3 + hour] for hour in range(40)] == [
        [[], text] for text in clean_texts
    ]
    assert actual[43][1] == "[REMOVED] [REMOVED] [REMOVED] [IP]"


@pytest.mark.parametrize(
    "days", [[1], [1, 2], [1] * 2000], ids=["one text", "two texts", "copies"]
)
def test_generalises_name_that_only_occurs_with_its_ip_address(spark, days):
    pii_texts = [f"Quorn wrote from 10.0.0.1 on day {day}" for day in days]
    clean_texts = [f"We wrote a quote from home on day {day}" for day in range(500)]
    expected = [f"quo* wrote from [IP] on day {day}" for day in days] + clean_texts
    assert row_multiset(
        sanitise(make_corpus(spark, enumerate(pii_texts + clean_texts))), "sanitised"
    ) == Counter(zip(expected))


def test_redacts_every_name_in_long_contact_list(spark):
    names = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{i:04}") for i in range(5000)
    ]
    contacts_text = " ".join(
        f"{name} at {i}@example.com" for i, name in enumerate(names)
    )
    result_df = sanitise(
        make_corpus(spark, enumerate([contacts_text, "at home", "at work"]))
    )
    assert (" ".join(["[REMOVED] at [EMAIL]"] * 5000),) in row_multiset(
        result_df, "sanitised"
    )


def test_entity_in_every_document_has_no_quasi_identifiers(spark):
    assert rows(
        sanitise(make_corpus(spark, [(1, "Ask at pm@example.com")])), "sanitised"
    ) == [("Ask at [EMAIL]",)]


def test_flagged_terms_match_reference_pmi_calculation(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        owner_id = rng.randrange(30)
        words = {
            chr(0x3B1 + owner_id % 17) * (1 + owner_id // 17),
            *rng.sample("abcdefghijklmnopqrstuvwxyz", 3),
        }
        texts.append(
            " ".join([*sorted(words), *[f"10.0.0.{owner_id}"] * (rng.random() < 0.7)])
        )
    texts += texts[:20]
    doc_freq = Counter(word for text in texts for word in text.split())

    def is_quasi_identifier(word, entity):
        cooccurrences = [text for text in texts if {word, entity} <= set(text.split())]
        smoothed_freq = doc_freq[word] + 1 - len(cooccurrences) / doc_freq[entity]
        pmi = math.log(
            len(texts) * len(cooccurrences) / (smoothed_freq * doc_freq[entity])
        )
        return pmi >= 0.9 * math.log(len(texts) / doc_freq[entity])

    expected = [
        [
            w
            for w in text.split()[:-1]
            if "." in text and is_quasi_identifier(w, text.split()[-1])
        ]
        for text in texts
    ]
    actual = sorted(
        rows(sanitise(make_corpus(spark, enumerate(texts))), "doc_id", "text", "spans")
    )
    assert [
        [text[start:end] for kind, start, end in spans if kind == "term"]
        for _, text, spans in actual
    ] == expected
    assert 20 < sum(map(bool, expected)) < 200


def test_chance_cooccurrence_with_frequent_entity_is_not_redacted(spark):
    texts = [f"{i} Acme {'lucky ' * (i < 3)}at info@example.com" for i in range(100)]
    result_df = sanitise(
        make_corpus(spark, enumerate(texts + [f"at {i}" for i in range(200)]))
    )
    assert ("0 [REMOVED] lucky at [EMAIL]",) in row_multiset(result_df, "sanitised")


def test_sanitise_handles_edge_cases(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("10.0.0.1", "[IP]"),
        ("1 + 1", "1 + 1"),
        *[("call +4111 1111 1111 1111@x.org now", "[REMOVED] +[CARD] [REMOVED]")] * 2,
        (
            f"{LONG_TEXT} +1 (202) 555-0100",
            re.sub("[a-z]+", "[REMOVED]", LONG_TEXT) + " [PHONE]",
        ),
    ]
    docs_df = make_corpus(spark, [(None, text) for text, _ in cases]).withColumnRenamed(
        "lang", "Spans"
    )
    result_df = sanitise(docs_df)
    assert result_df.columns == [
        name for name in docs_df.columns if name != "Spans"
    ] + ["spans", "sanitised"]
    assert row_multiset(result_df, "text", "sanitised") == Counter(cases)
    assert rows(sanitise(make_corpus(spark, []))) == []


def test_disclosure_threshold_is_inclusive(spark):
    texts = [f"Zyx {i} 10.0.0.1" for i in range(3)] + ["other"] * 4
    assert ("[REMOVED] 0 [IP]",) in row_multiset(
        sanitise(make_corpus(spark, enumerate(texts)), disclosure=1.0), "sanitised"
    )


def test_personal_data_spans_lists_all_entities_per_document(spark, data_dir):
    text_by_doc_id = dict(
        rows(queries.read_documents(spark, data_dir), "doc_id", "text")
    )
    actual = queries.personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(text_by_doc_id)
    for row in actual:
        spans = reference_entities(text_by_doc_id[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(
            serialized_spans
        )
