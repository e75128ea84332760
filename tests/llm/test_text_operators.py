"""Licences, languages, tokens, quality and secrets on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from audiencekit.llm import byte_bpe, language_id, license_scan, quality_rules, secret_scan
from tests.llm.rows import odd_texts, table, text


def by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def test_license_phrases_and_notices(spark):
    rows = [
        (20, "All rights reserved. CC-BY, cc by!"), (21, "all rights are reserved"), (22, "Licensed under the Apache License, Version 2.0."),
        (23, "Licensed under the well known Apache License, Version 2.0"), (24, text(1, 300)), (25, "general public general public license"),
    ]
    spans, words = license_scan.scan(table(spark, rows + odd_texts()))
    assert words.count() == len(rows + odd_texts())
    found = Counter((row.id, row.label, row.exact, row.first_word) for row in spans.collect())
    assert found == Counter({
        (20, "reserved", True, 0): 1, (20, "cc-by", True, 3): 1, (20, "cc-by", True, 5): 1,
        (22, "apache-2.0", False, 0): 1, (23, "apache-2.0", False, 0): 1, (25, "gpl", True, 2): 1,
    })
    assert license_scan.scan(table(spark, []))[0].collect() == []


def test_notices_beside_each_other_keep_their_own_labels(spark):
    rows = [
        (1, "Licensed under CC BY, CC BY-SA"), (2, "Licensed under CC BY-NC, CC BY-SA, CC BY-ND, CC BY 4.0"), (3, "cc by " * 400),
        (4, "Released under the MIT license. " * 50), (5, "All rights reserved."), (5, "Released under the MIT license."), (5, None), (5, "other words"),
    ]
    spans, _ = license_scan.scan(table(spark, rows))
    found: dict = {}
    for row in spans.collect():
        found.setdefault((row.id, row.text_key), []).append(row)
    labels = {i: {row.label for row in found[i, key]} for i, key in found if i != 5}
    assert labels == {1: {"cc-by", "cc-by-sa"}, 2: {"cc-by", "cc-by-nc", "cc-by-sa"}, 3: {"cc-by"}, 4: {"mit"}}
    assert sorted((row.first_word, row.last_word) for (i, _), runs in found.items() if i == 4 for row in runs) == [(5 * i, 5 * i + 4) for i in range(50)]
    assert sorted(row.label for (i, _), runs in found.items() if i == 5 for row in runs) == ["mit", "reserved"]
    assert len({key for i, key in found if i == 5}) == 2


def test_licences_equal_a_search_word_by_word(spark):
    known = {**license_scan.PHRASES, **license_scan.NOTICES}
    chosen, rows = random.Random(6), []
    for i in range(200):
        parts = [text(i + j, chosen.randrange(4, 30)) for j in range(3)]
        rows.append((i, " -- ".join(x for part in parts for x in (part, chosen.choice(["", *known]).title()))))
    spans, _ = license_scan.scan(table(spark, rows))
    found = Counter((row.id, row.label, row.first_word) for row in spans.collect())
    expected: Counter = Counter()
    for i, value in rows:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), value))
        for notice, label in known.items():
            parts = notice.split()
            expected.update((i, label, at) for at in range(len(words)) if words[at:at + len(parts)] == parts)
    assert found == expected and len(expected) > 400


def test_languages_of_held_out_texts(spark):
    # Four made-up languages in two families; those of one family share most syllables.
    sounds = {"en": ["the", "wa", "ly"], "de": ["the", "wa", "sch"], "fr": ["eau", "oi", "que"], "es": ["eau", "oi", "ción"]}

    def say(lang: str, seed: int) -> str:
        chosen = random.Random(f"{lang}{seed}")
        return " ".join("".join(chosen.choices(sounds[lang], k=chosen.randint(1, 3))) for _ in range(30))

    known = [(i, say(lang, i), lang) for lang in sounds for i in range(40)]
    model = language_id.train(table(spark, known + [(0, None, "en"), (0, "no label")]).select("lang", "text"))
    unseen = {100 * n + i: (say(lang, 1000 + i), lang) for n, lang in enumerate(sounds) for i in range(25)}
    found = by_id(language_id.identify(table(spark, [(i, x) for i, (x, _) in unseen.items()]), model))
    assert np.mean([found[i].lang_pred == lang for i, (_, lang) in unseen.items()]) >= 0.97
    odd = by_id(language_id.identify(table(spark, odd_texts()), model))
    assert {i for i, row in odd.items() if row.lang_pred == "und"} - {None} == {1, 2, 3}
    assert all(0 <= row.score <= 1 for row in [*odd.values(), *found.values()])


def test_only_texts_without_a_language_are_dropped(spark):
    rows = [(1, "the wash", "en"), (2, "eau oique", "fr"), (3, "the wash"), (None, "eau oi"), (5, None, "en"), (6, "12 !", "fr"), (7, "", None), (3, "eau")]
    kept = language_id.keep_known_languages(spark, table(spark, rows), "")
    assert kept.columns == table(spark, rows).columns
    assert Counter((row.doc_id, row.text, row.lang) for row in kept.collect()) == Counter(
        [(1, "the wash", "en"), (2, "eau oique", "fr"), (3, "the wash", "en"), (None, "eau oi", "fr"), (3, "eau", "fr")]
    )
    assert language_id.keep_known_languages(spark, table(spark, []), "").collect() == []


def test_without_any_language_all_texts_with_letters_stay(spark):
    kept = language_id.keep_known_languages(spark, table(spark, [(1, "the wash"), (2, None), (3, "12 !"), (4, "eau")]), "")
    assert sorted((row.doc_id, row.text, row.lang) for row in kept.collect()) == [(1, "the wash", None), (4, "eau", None)]


def test_a_language_of_many_copies_is_learned(spark):
    few = spark.range(60_000).selectExpr("'fr' AS lang", "concat('eau oique ', id % 5) AS text")
    model = language_id.train(few.union(table(spark, [(1, "the wash", "en")]).select("lang", "text")), limit=5)
    assert sorted(lang for members in model.families.values() for lang in members) == ["en", "fr"]


def test_a_corpus_of_one_language_has_only_that(spark):
    model = language_id.train(table(spark, [(1, "the wash", "en"), (2, "washed", "en")]).select("lang", "text"))
    assert [row.lang_pred for row in language_id.identify(table(spark, [(1, "text"), (2, "")]), model).orderBy("doc_id").collect()] == ["en", "und"]


def test_without_labelled_texts_every_language_is_unknown(spark):
    model = language_id.train(table(spark, [(1, "text")]).select("lang", "text"))
    assert [row.lang_pred for row in language_id.identify(table(spark, [(1, "text")]), model).collect()] == ["und"]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    whole = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    rows = [(i, x) for i, x in odd_texts() if i] + [(30, "  a  b \n\n c's " * 9000), (31, "<|endoftext|>")]
    found = by_id(byte_bpe.decode_tokens(byte_bpe.encode_texts(table(spark, rows), path), path))
    for i, value in rows:
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == whole.encode_ordinary(value or "")
        assert bytes(found[i].decoded).decode() == (value or "")


def test_quality_measures_and_host_verdicts(spark):
    clean, junk = text(2, 200), "### $$$ " * 60 + text(3, 100)
    rows = [(i, clean if i % 2 else junk, None, "bad" if i < 40 or i % 2 == 0 else "good") for i in range(80)]
    rows += [(100, clean, None, None), (101, "a b c d " * 50, None, "good"), (102, "same line\n" * 3 + "other", None, "good"), (103, None, None, "good")]
    found = by_id(quality_rules.judge(table(spark, rows)))
    assert [found[102][name] for name in quality_rules.MEASURES] == [7, 29, 0, 2, 6]
    assert found[101].base_failed and found[103].base_failed and found[103].n_words == 0
    assert all(found[i].kept for i in (1, 41, 100))
    assert not found[0].kept
    assert len(quality_rules.judge(table(spark, odd_texts())).collect()) == len(odd_texts())
    assert quality_rules.judge(table(spark, [])).collect() == []


@pytest.mark.parametrize("value", ["ab" * 20, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "q7Rk2ZpX9vLm4TnB8wYc3HdJ6sFg5A", "abcdefghij0123456789+/_=-ABCDEFG"])
def test_entropy_of_the_best_window(spark, value):
    def bits(part: str) -> float:
        return -sum(n / 20 * np.log2(n / 20) for n in Counter(part).values())

    found = spark.range(1).select(secret_scan.highest_entropy(F.lit(value))).first()[0]
    assert found == pytest.approx(max(bits(value[i:i + 20]) for i in range(len(value) - 19)))


def test_secrets_and_redaction(spark):
    # Credentials made up for this test.
    key, digits = "AKIA" + "Q7R2Z9X4V8L5T3N6", hashlib.sha256(b"made up").hexdigest()
    rows = [
        (40, f'é🙂 password: "hunter22" then {key}.'), (41, f"{digits} {digits}"), (42, "token = abc; secret=short"), (43, "q7Rk2ZpX9vLm4TnB8wYc3HdJ6sFg5A"),
        (44, "example-q7Rk2ZpX9vLm4TnB8wYc3HdJ6sFg5A"), (45, text(4, 400)),
    ]
    found = by_id(secret_scan.scan(table(spark, rows + odd_texts())))
    assert [tuple(x) for x in found[40].secrets] == [(3, 0, 22), (29, 1, 49)]
    assert [tuple(x) for x in found[41].secrets] == [(0, 2, 64), (0, 3, 64), (65, 2, 129), (65, 3, 129)]
    assert [tuple(x)[1] for x in found[43].secrets] == [3]
    assert not any(found[i].secrets for i in (42, 44, 45, 1, 2, 8, 9) if i != 42)
    clean = by_id(secret_scan.redact_secrets(spark, table(spark, rows + odd_texts()), ""))
    assert clean[40].text == "é🙂 [SECRET]\" then [SECRET]."
    assert clean[41].text == "[SECRET] [SECRET]"
    assert clean[45].text == rows[5][1] and clean[1].text is None
    assert re.search("hunter22", clean[40].text) is None


@pytest.mark.parametrize("alphabet", [
    string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567", string.ascii_lowercase, string.ascii_uppercase,
    string.ascii_letters, string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789ABCDEF",
])
@pytest.mark.parametrize("length", [24, 32, 40])
def test_random_strings_of_every_alphabet_are_found(spark, alphabet, length):
    # Keys made up for this test.
    chosen = random.Random(f"{alphabet}{length}")
    rows = [(i, "".join(chosen.choices(alphabet, k=length))) for i in range(500)]
    assert secret_scan.scan(table(spark, rows)).where("exists(secrets, x -> x.kind = 3)").count() >= 0.96 * len(rows)


def test_long_words_paths_and_names_are_not_random(spark):
    values = [
        "Donaudampfschifffahrtsgesellschaft", "internationalization-and-localization", "src/components/navigation/header", "antidisestablishmentarianism",
        "HttpServletRequestWrapperFactory", "how-to-bake-bread-in-10-easy-steps", "wp-content/uploads/2023/05/summer-festival", "MAXIMUM_NUMBER_OF_CONNECTIONS",
        "anticonstitutionnellement", "electroencefalografista", "Rindfleischetikettierungsgesetz", "550e8400-e29b-41d4-a716-446655440000", "2024-01-02/2024-03-04/2024-05-06",
        "user_preferences_notification_settings", "desproporcionadamente/extraordinariamente",
    ]
    found = secret_scan.scan(table(spark, list(enumerate(values)))).where("size(secrets) > 0")
    assert [values[row.doc_id] for row in found.collect()] == []


def test_places_and_redaction_of_a_text_with_many_secrets(spark):
    # Digests of made-up names; more of them than are handled in one block.
    digests = [hashlib.md5(str(i).encode()).hexdigest() for i in range(600)]
    lines = [f"é{i} {digest}" for i, digest in enumerate(digests)]
    df = table(spark, [(1, "\n".join(lines)), (2, digests[0]), (3, "".join(digests[:9]) + " end")])
    found = by_id(secret_scan.scan(df))
    places = [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{24,}", "\n".join(lines))]
    assert [tuple(x) for x in found[1].secrets if x.kind == 2] == places
    clean = by_id(secret_scan.redact_secrets(spark, df, "").select("doc_id", "text"))
    assert clean[1].text == "\n".join(f"é{i} [SECRET]" for i in range(600))
    assert clean[2].text == "[SECRET]" and clean[3].text == "[SECRET] end"


def test_a_long_random_string_takes_time_in_proportion(spark):
    # An inline image made up for this test; no rule for examples applies to it.
    chosen = random.Random(8)
    image = "".join(chosen.choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    rows = [(1, f'<img src="data:image/png;base64,{image}"> end'), (2, "q7" * 200_000)]
    begun = time.monotonic()
    found = by_id(secret_scan.scan(table(spark, rows)))
    assert time.monotonic() - begun < 60
    assert tuple(found[1].secrets[-1])[1:] == (3, 32 + len(image)) and not found[2].secrets


def test_spans_equal_a_plain_search(spark):
    # Lines with credentials made up for this test.
    chosen, rows = random.Random(9), []
    for i in range(150):
        key = "".join(chosen.choices(string.ascii_uppercase + string.digits, k=chosen.randrange(12, 22)))
        digest = hashlib.sha1(str(i).encode()).hexdigest()[:chosen.randrange(20, 40)]
        words = [f'Api_Key = "{digest}"', f"AKIA{key}", "secret:x", f"tokens:{key}", digest, "é🙂", f"password=='{key}'"]
        rows.append((i, " ".join(chosen.choices(words, k=9))))
    found = by_id(secret_scan.scan(table(spark, rows)))
    for i, value in rows:
        expected = []
        for number, (_, pattern, group, least) in enumerate(secret_scan.PATTERNS):
            expected += [(m.start(), number, m.end()) for m in re.finditer(pattern, value) if len(m[group]) >= least]
        assert [tuple(x) for x in found[i].secrets if x.kind < 3] == sorted(expected)
