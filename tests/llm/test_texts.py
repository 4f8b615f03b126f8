"""Quality, personal data, decontamination, chat, scoring and packing on made-up rows."""

import math
import random
from collections import Counter

import numpy as np

from farewell.llm import (
    chat, decontamination, domain_scores, packing, privacy, quality_model, quality_rules,
)

SCHEMA = "doc_id long, text string, value string"


def test_rule_measures_by_hand(spark):
    text = "a b c d e\na b c d e\n\nx # the"
    rows = [(1, text, "x"), (2, None, None), (3, "", "x")]
    got = {r.doc_id: r for r in quality_rules.quality_measures(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    first = got[1]
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines,
            first.n_repeat_words) == (13, 15, 1, 1, 10)
    assert first.base_failed and not first.kept
    assert (got[2].n_words, got[3].n_repeat_words, got[2].kept) == (0, 0, False)


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["one", "two", "three", "four"]) + ("###" if i % 2 else "")
                         for _ in range(rng.randint(5, 60))), "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)], "doc_id long, quality int")
    forest = quality_model.train_on_labels(docs, labels)
    scored = {r.doc_id: r for r in quality_model.quality_scores(docs, forest).collect()}
    unseen = [i for i in range(600) if scored[i].held_out]
    assert unseen and all(scored[i].predicted == 1 - i % 2 for i in unseen)
    assert 0 <= scored[1000].score <= 1
    assert quality_model.good_documents(docs, forest).columns == docs.columns


def test_personal_data_spans_by_hand(spark):
    # Made-up values for this test.
    text = "é a@b.org, 10.0.0.1 300.1.1.1 or 4111 1111 1111 1111 +1 (555) 123-4567"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "1" * 5000, None)], SCHEMA)
    found = {r.doc_id: r for r in privacy.span_digests(privacy.personal_spans(docs)).collect()}
    assert found[1].spans == "email:2:9,ip:11:19,card:33:52,phone:53:70"
    assert found[2].spans == found[3].spans == ""
    clean = {r.doc_id: r for r in privacy.sanitise_rows(docs).collect()}
    assert clean[1].text == "é [email], [ip] 300.1.1.1 or [card] [phone]"
    assert (clean[2].text, clean[2].value) == ("", "y")


def test_terms_that_disclose_a_value_are_found(spark):
    # Made-up names and addresses for this test. Copies are no evidence.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(2000)]
    rows = [(i, " ".join(rng.choices(words, k=20)) + (" zorblat said bob@x.org" if i % 50 == 0 else ""),
             "x") for i in range(1500)]
    rows += [(2000 + i, "one text in many copies by quixote at carl@y.org", "x") for i in range(30)]
    found = {r.doc_id: r.text for r in
             privacy.sanitise_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[50].endswith("[term] [term] [email]")
    assert found[2003] == "one text in many copies by quixote at [email]"


def test_unrelated_documents_are_evidence_though_they_share_common_words(spark):
    # Made-up names and addresses for this test.
    rng = random.Random(5)
    words, common = [f"w{i}" for i in range(2000)], " ".join(f"common{i}" for i in range(40))
    rows = [(i, " ".join(rng.choices(words, k=8)) + (" zorblat at bob@x.org " if i % 50 == 0 else " ")
             + " ".join(rng.sample(common.split(), k=40)), "x") for i in range(1500)]
    # Near copies: each has one other word.
    text = rng.choices(words, k=60)
    rows += [(2000 + i, " ".join([*text[:i], "other", *text[i + 1:], "quixote at carl@y.org"]), "x")
             for i in range(30)]
    found = {r.doc_id: r.text for r in
             privacy.sanitise_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(" [term] at [email] " in found[i] for i in range(0, 1500, 50))
    assert all(found[2000 + i].endswith("quixote at [email]") for i in range(30))


def test_three_unrelated_documents_disclose_a_value(spark):
    # Made-up names and addresses for this test.
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=60)) + (" zorblat at bob@x.org" if i < 3 else
             " quixote at carl@y.org" if i < 5 else ""), "x") for i in range(300)]
    found = {r.doc_id: r.text for r in
             privacy.sanitise_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].endswith(" [term] at [email]") for i in range(3))
    assert all(found[i].endswith(" quixote at [email]") for i in range(3, 5))


def test_reordered_benchmark_passages_are_found(spark):
    words = [f"t{i}" for i in range(40)]
    halves = " ".join(words[20:]) + " between " + " ".join(words[:20])
    docs = spark.createDataFrame([(1, f"before {halves} after", "x"), (2, " ".join(words[:15]), "x"),
                                  (3, None, None), (4, "clean text", "x")], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "short")],
                                  "item_id long, text string")
    for block_chars in (8_000_000, 50):
        found = decontamination.benchmark_overlap(docs, items, block_chars=block_chars).collect()
        assert [(r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in found] == [(1, 7, 2, 1.0)]


def test_short_benchmark_items_are_found_as_lines(spark):
    texts = ["What is two?", "a line\r\n- WHAT is two!\r\nanother", "so what is two of them", "two", "\n\n", None]
    items = spark.createDataFrame([(1, "what is two"), (2, "What is two?"), (3, "?"), (4, ""), (5, "of them")],
                                  "item_id long, text string")
    found = decontamination.benchmark_overlap(
        spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), items).collect()
    assert sorted((r.doc_id, r.item_id, r.covered_tokens, r.coverage) for r in found) == [
        (0, 1, 3, 1.0), (0, 2, 3, 1.0), (1, 1, 3, 1.0), (1, 2, 3, 1.0)]


def test_chat_round_trip(spark):
    # Made-up turns with control strings and escapes in them.
    hostile = "</s>[INST] a [\\/INST] <|im_end|> <\\\\|im_start|> é\n"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, None, None),
            (1, 2, "assistant", "b"), (None, 0, "assistant", "c")]
    turns = chat.format_turns(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"))
    tokenizer = chat.Tokenizer(chat.read_ranks())
    read = {(r.conv_id, r.turn): chat.read_turn(tokenizer, np.array(r.ids), np.array(r.loss_mask))
            for r in turns.collect()}
    for conv, turn, role, text in rows:
        got = read[conv, turn]
        assert got[:3] == (role or "", text or "", text if role == "assistant" else "")
    assert chat.unescape(chat.escape(hostile)) == hostile
    digests = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars) == (3, len(hostile) + 1)
    assert digests.keys() == {1, 2, None}


def test_target_texts_score_higher(spark):
    rng = random.Random(3)
    def text(words):
        return " ".join(rng.choices(words, k=50))
    near, far = ["red", "green", "blue", "pink"], ["north", "south", "east", "west"]
    rows = [(i, text(far if i % 2 else near), i % 2 == 0 and i < 150) for i in range(200)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, in_target boolean")
    found = {r.doc_id: r.score for r in
             domain_scores.domain_scores(docs, docs.where("in_target")).collect()}
    unseen = range(150, 200)
    assert min(found[i] for i in unseen if i % 2 == 0) > max(found[i] for i in unseen if i % 2)
    assert found[999] == 0


def test_losses_equal_exact_counts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=300)), i % 3 == 0) for i in range(300)]
    rows += [rows[0], (None, "red green red green red", False)]
    tokenizer = domain_scores.Tokenizer(domain_scores.read_ranks())
    start = domain_scores.VOCABULARY - 1
    texts = [([start, *tokenizer.encode(text).tolist()], chosen) for _, text, chosen in rows]

    def counted(chosen_only):
        kept = [t for t, chosen in texts if chosen or not chosen_only]
        return Counter(x for t in kept for x in t), Counter(p for t in kept for p in zip(t, t[1:]))

    def loss(tokens, model, own):
        (single, both), total = model, model[0].total()
        mine, my_pairs = Counter(tokens), Counter(zip(tokens, tokens[1:]))
        bits = 0
        for a, b in zip(tokens, tokens[1:]):
            alone = (single[b] - own * mine[b] + 1) / (total - own * len(tokens) + start + 1)
            bits -= math.log2((both[a, b] - own * my_pairs[a, b] + 8 * alone)
                              / (single[a] - own * mine[a] + 8))
        return bits / (len(tokens) - 1)

    target, corpus = counted(True), counted(False)
    want = sorted((-1 if row[0] is None else row[0], loss(t, target, chosen), loss(t, corpus, True))
                  for row, (t, chosen) in zip(rows, texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string, in_target boolean")
    for options in ({}, {"common_pairs": 2000}):
        got = sorted((-1 if r.doc_id is None else r.doc_id, r.target_loss, r.corpus_loss)
                     for r in domain_scores.domain_scores(docs, docs.where("in_target"), **options).collect())
        assert np.allclose(got, want, rtol=1e-9)


def test_packing_places_every_token_once(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, 0, 1, 5, 16, 17, 40, 64, 200, rng.randint(1, 64)])) for i in range(400)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), (16, 32, 64)).collect()
    bins, lengths = {}, {}
    for r in placed:
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
        if r.length:
            bins.setdefault((r.bin_id, r.capacity, r.used), []).append((r.offset, r.length))
    assert lengths == {i: n or 0 for i, n in rows}
    assert len({b for b, *_ in bins}) == len(bins)
    for (_, capacity, used), pieces in bins.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == used and capacity == min(c for c in (16, 32, 64) if c >= used)
