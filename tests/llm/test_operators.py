"""Each text operator against a plain version of itself, on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffline.llm import chat, contamination, language, mixing, rare_features, secret_scan
from tariffline.llm import simhash, substrings, token_files, toxicity
from tariffline.llm.chat_template import Template, TemplateError
from tariffline.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, part string"
WORDS = "river stone walks under quiet lamps while seven birds count paper boats near old bridges".split()


def prose(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary, NULL, empty, repeated and very long texts, and a column named like a result."""
    texts = [prose(i, 40) for i in range(12)] + [None, "", prose(1, 40), prose(99, 30_000), "é" * 300, "x"]
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, None if i == 3 else "s", "p")
                                  for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, documents):
    rows = simhash.near_duplicates(documents).collect()
    marks = {r["doc_id"]: r["fp"] & (1 << 64) - 1 for r in rows}
    group = {d: d for d in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert group[14] == 1 and group[13] == group[12] == 12


def test_near_duplicates_of_nothing(documents):
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_repeats_match_a_scan_of_all_strings(documents):
    rows = {r["doc_id"]: (r["n_removed"], bytes(r["kept"]))
            for r in substrings.without_repeats(documents).collect()}
    seen = set()
    for doc in sorted(documents.collect(), key=lambda r: r["doc_id"]):
        data = (doc["text"] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert rows[doc["doc_id"]] == (int(gone.sum()), kept)


def test_records_of_repeats_keep_their_values_in_a_shuffle():
    rows = [(2**64 - 1, 0, -2**50, 0, 1), (5, 2**63, 2**40, 2**33, 64), (5, 1, 7, 3, 255)]
    records = np.array(rows, substrings._RECORD)
    assert (substrings._from_bytes(substrings._to_bytes(records)) == records).all()


def test_token_files_give_back_every_document(spark, documents, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_tokens(documents, scratch + "/t", path)
    found = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist())
             for r in token_files.read_tokens(spark, scratch + "/t").collect()}
    plain, start = Tokenizer.from_file(path), 0
    for doc in sorted(documents.collect(), key=lambda r: r["doc_id"]):
        ids = plain.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        assert found[doc["doc_id"]] == (start, ids)
        start += len(ids)
    some = token_files.read_tokens(spark, scratch + "/t", [3, 5, 777]).collect()
    assert sorted(r["doc_id"] for r in some) == [3, 5]


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(PerfectHash.of(keys).numbers(keys)) == list(range(len(keys)))
    assert len(PerfectHash.of(keys[:0]).numbers(keys[:0])) == 0


def test_mixture_meets_its_targets():
    cells = np.array([(a, b) for a in range(3) for b in range(2)])
    tokens, targets = np.array([5.0, 1, 2, 8, 4, 4]), [np.array([0.5, 0.2, 0.3]), np.array([0.6, 0.4])]
    factors, scale = mixing.rake(cells, tokens, targets)
    kept = tokens * scale * factors[0][cells[:, 0]] * factors[1][cells[:, 1]]
    for d, target in enumerate(targets):
        assert np.allclose(np.bincount(cells[:, d], kept) / kept.sum(), target, atol=1e-6)
    assert np.isclose((kept / tokens).max(), 1)


@pytest.mark.parametrize("on_driver", [10_000, 0])
def test_every_category_meets_its_target(spark, monkeypatch, on_driver):
    monkeypatch.setattr(mixing, "CELLS_ON_DRIVER", on_driver)
    rows = [(f"site{i}", lang, float(1 + i % 7)) for i in range(2500) for lang in ("en", "fr")]
    documents = spark.createDataFrame([*rows, ("small", "en", 0.5), ("small", "fr", 0.5)],
                                      "source string, lang string, tokens double")
    dimensions = {"source": F.col("source"), "lang": F.col("lang")}
    mixture = mixing.target_mixture(documents, dimensions, F.col("tokens"),
                                    {"source": {"small": 0.1}, "lang": {"en": 0.7}})
    kept = mixing.with_probability(documents, mixture, dimensions).toPandas()
    kept["tokens"] *= kept["probability"]
    total = kept["tokens"].sum()
    assert np.isclose(kept["probability"].max(), 1)
    assert np.isclose(kept.loc[kept["source"] == "small", "tokens"].sum() / total, 0.1)
    assert np.isclose(kept.loc[kept["lang"] == "en", "tokens"].sum() / total, 0.7)


def test_mixing_keeps_columns_and_takes_odd_rows(documents):
    found = mixing.mixed_documents(documents)
    assert found.columns == documents.columns
    assert mixing.mixed_documents(documents.limit(0)).count() == 0


def test_topics_by_their_marks(spark):
    # The notices and addresses are made up for the test.
    topics = {"licensing": ["Copyright 2020", "ALL RIGHTS RESERVED", "licenced under terms", "License under f(x)"],
              "contacts": ["write to a.b@c-d.org", "call +1 (23) 456-78"], "tables": ["a | b | c"],
              "code": ["@app.route\ndef f(x):", "int a;\n", "<b>x</b>"], "prose": ["a | b", "at @ noon; 1 + 2", "", None]}
    rows = [(topic, text) for topic, texts in topics.items() for text in texts]
    found = spark.createDataFrame(rows, "topic string, text string").select(
        "topic", "text", mixing.topic_of(F.col("text")).alias("found")).collect()
    assert [(r["text"], r["found"]) for r in found] == [(text, topic) for topic, text in rows]


def test_languages_are_told_apart():
    known = {"a": prose(1, 300), "b": prose(2, 300)[::-1]}
    profiles = language.LanguageProfiles.of(
        {k: language.ranked(*language.profile(v)) for k, v in known.items()})
    assert profiles.predict(prose(5, 30))[0] == "a"
    assert profiles.predict(prose(5, 30)[::-1])[0] == "b"
    assert [profiles.predict(t)[0] for t in (None, "", "12 +")] == ["und"] * 3


def test_language_profile_of_a_long_text_is_counted_whole(monkeypatch):
    text = prose(3, 500)
    whole = language.profile(text)
    monkeypatch.setattr(language, "BUFFER_BYTES", 400)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language.profile(text)))


def test_fingerprints_follow_the_text():
    texts = [prose(i, 200) for i in range(6)] + ["", None, "x"]
    found = rare_features.fingerprints(texts)
    assert found == [rare_features.fingerprints([t])[0] for t in texts]
    edited = rare_features.fingerprints([texts[0][:900] + texts[1][900:]])[0]
    assert rare_features.likeness(found[0], found[0]) == 1
    assert rare_features.likeness(found[0], edited) > rare_features.likeness(found[0], found[1]) + 0.2
    assert rare_features.likeness(found[6], found[7]) == 1 and rare_features.likeness(found[6], found[0]) == 0


# The chat turns below are made up for the test.
TURNS = [(1, 0, "user", "hi <|end|> there"), (1, 1, "assistant", "[INST] <\\|says|> ok"), (1, 2, None, None),
         (2, 0, "assistant", ""), (2, 1, "assistant", "</s>")]


def test_conversations_read_back(spark, monkeypatch):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    for conv_id in (1, 2):
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv_id]
        loss = "".join(t for r, t in own if r == "assistant")
        assert rows[conv_id]["n_turns"] == len(own)
        assert rows[conv_id]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (rows[conv_id]["loss_chars"], rows[conv_id]["loss_sha256"]) == (
            len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_template_folds_constants_and_stays_closed():
    template = Template("a{% if 'x' == 'x' %}{{ 'b' ~ 'c' }}{% else %}{{ y }}{% endif %}d")
    assert len(template.tree) == 1 and list(template.render({})) == [("abcd", False)]
    for source in ("{{ x.__class__ }}", "{% for x in y %}", "{{ f(1) }}", "{{ x | unknown }}"):
        with pytest.raises(TemplateError):
            list(Template(source).render({"x": "text"}))


def test_guard_is_reversible():
    draw = random.Random(2)
    parts = [*chat.CONTROLS, "\\", "<", "[", "|", "a"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 6)))
        assert chat.unguard(chat.guard(text)) == text
        assert not any(c in chat.guard(text) for c in chat.CONTROLS)


def test_edited_items_are_found():
    items = [(i, prose(100 + i, 30)) for i in range(5)] + [(9, None), (10, "")]
    finder = contamination.ItemFinder(items)
    changed = items[2][1].split()
    changed[10] = "changed"
    texts = ["Before. " + items[0][1].upper() + " after", " ".join(changed), prose(7, 300), None, ""]
    assert [[i for i, _ in found] for found in finder.find(texts)] == [[0], [2], [], [], []]


def test_short_quoted_and_unspaced_items_are_found():
    items = ["seven lamps", "which bird is red?", "the old boat sank near", "河上有七座桥", "x"]
    finder = contamination.ItemFinder(list(enumerate(items)))
    texts = [f"{before}{item}{after}" for item in items[:4]
             for before, after in (("", ""), ("Quiet ", " under."), ('Quiet ("', '") under'), ("昨天我们看到", "在雨中"))]
    found = [[pair for pair in row if pair[0] != 4] for row in finder.find(texts)]
    assert found == [[(i, 0)] for i in range(4) for _ in range(4)]
    assert finder.find(["an x, e", "(x)", "七x座", "axe", "éx", "x1", "y"]) == [[(4, 0)]] * 3 + [[]] * 4


def test_items_inside_words_are_not_found():
    finder = contamination.ItemFinder([(1, "yes"), (2, "the cat"), (3, "seven lamps under")])
    assert finder.find(["eyes and yesterday", "bathe cats", "seven lamps underneath", "Yes: the CAT.", "seven lamp under"]) == [
        [], [], [], [(1, 0), (2, 0)], [(3, 1)]]


def test_border_distance_equals_a_plain_one():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(8)
    for _ in range(300):
        item, text = ("".join(rng.choices("ab ", k=n)).encode() for n in (rng.randrange(1, 6), rng.randrange(0, 14)))
        best = min(plain(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        assert contamination.edit_distance_within(item, text) == best
        text = text.replace(b"b", "é".encode())
        free = [k for k in range(len(text) + 1) if k in (0, len(text)) or b" " in text[k - 1:k + 1]]
        assert contamination.edits_between_borders(item, text) == min(
            [len(item), *(plain(item, text[i:j]) for i in free for j in free if i < j)])


def test_an_item_is_compared_with_few_parts_of_a_text(monkeypatch):
    compared, edits = [], contamination._edits
    monkeypatch.setattr(contamination, "_edits", lambda *args: compared.append(1) or edits(*args))
    item = contamination.normalised(prose(3, 40))
    assert contamination.edits_between_borders(item, b"before " + item + b" and after it") == 0
    assert len(compared) <= 3


@pytest.mark.parametrize("size", [30, 80, 230])
def test_items_with_scattered_edits_are_found_up_to_the_limit(size):
    draw = random.Random(size)
    items = [(i, prose(200 + i, 60)[:size].strip()) for i in range(60)]
    finder = contamination.ItemFinder(items)
    texts = []
    for _, item in items:
        letters = list(item)
        for at in draw.sample(range(len(item)), len(item) // 5):
            letters[at] = draw.choice("zxqj")
        texts.append("Before: " + "".join(letters) + " and after")
    assert sum(i in dict(found) for i, found in enumerate(finder.find(texts))) >= 58


def test_secrets_by_kind():
    # The credentials are made up for the test.
    text = 'é Token = "abcd1234" secret: short AKIA' + "A1" * 8 + " " + "0f" * 16
    assert [(k, text[s:e]) for s, e, k in secret_scan.secrets_in(text)] == [
        ("assign", 'Token = "abcd1234'), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 16)]
    assert secret_scan.secrets_in(None) == secret_scan.secrets_in("") == []


@pytest.mark.parametrize("end", ["\n-----END RSA PRIVATE KEY-----", ""])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n"])
def test_private_keys_are_found_whole(end, line_end):
    # The key is made up for the test.
    key = ("-----BEGIN RSA PRIVATE KEY-----\n" + "MadeUp+Key/" * 5 + "\n" + "Qx7" * 20 + "\nAb9=" + end).replace("\n", line_end)
    text = f"see {key}\nand so on."
    assert [text[s:e] for s, e, kind in secret_scan.secrets_in(text) if kind == "pem"] == [key]


def test_toxicity_threshold_does_not_depend_on_the_sample():
    random_odds = np.random.default_rng(3)
    clean, toxic = random_odds.normal(0, 1, 8000), random_odds.normal(2, 1, 800)

    def threshold(n_clean):
        odds, labels = np.concatenate([clean[:n_clean], toxic]), np.repeat([0, 1], [n_clean, 800])
        slope, offset = toxicity._calibrated(odds, labels, np.where(labels == 1, 1, 8000 / n_clean))
        return -offset / slope

    assert abs(threshold(800) - threshold(8000)) < 0.15


def test_toxic_stems_are_learned_with_unseen_endings(spark):
    # The insult is made up for the test.
    rows = [(i, prose(i, 30) + (f" grumblix{'abcdefgh'[i % 8]}" if i % 3 == 0 else "")) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(documents, labels)
    scores = model.scores([prose(900, 40) + " grumblixzz", prose(901, 40), "", None])
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] < 0.5
    assert toxicity.train_toxicity(documents, labels.limit(0)).scores(["any"])[0] < 0.5
