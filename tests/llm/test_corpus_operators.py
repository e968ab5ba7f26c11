"""The corpus operators on small invented texts, against plain Python versions of what they compute."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest

from fleetlens.llm import (
    byte_pairs, components, languages, line_frequency, line_templates, mixing, near_duplicates, quality, toxicity,
    training_order, vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, set_id int"


def made_text(seed: int, words: int, vocabulary: int = 3000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}x" for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented documents with copies, near copies and odd rows; two columns clash with inner names."""
    rows = []
    for i in range(40):
        text = made_text(i, 80)
        rows.append((10 * i, text, "en", f"s{i % 3}"))
        if i % 4 == 0:
            rows.append((10 * i + 1, text.upper().replace("W", "w").replace("X", "x"), "en", "s0"))
        if i % 5 == 0:
            rows.append((10 * i + 2, text + " one more", "en", "s1"))
    rows += [
        (900, None, None, None), (901, "", "en", "s0"), (902, " \n\t ", "en", "s0"), (903, "two words", "en", None),
        (904, "Two  WORDS", "en", "s2"), (905, made_text(99, 30_000, 10**6), "en", "s2"), (None, made_text(0, 80), "en", "s0"),
        (906, "again " * 400, "en", "s1"), (907, "é 日本 😀 <|endoftext|> it's", "fr", "s1"),
    ]
    rows += [(908, "same row twice here now", "en", "s1")] * 2
    return spark.createDataFrame([(*r, len(r[1] or ""), "clash", 7) for r in rows], SCHEMA).repartition(3)


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(lowered)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def groups(rows: list) -> dict[int, int]:
    """The smallest id reachable from each row, by comparing all pairs."""
    sets = [shingles(r.text) for r in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    return {i: min((r.doc_id for r, x in zip(rows, label) if x == label[i] and r.doc_id is not None), default=None) for i in range(len(rows))}


def test_near_duplicates_equal_all_pairs(documents):
    rows = documents.collect()
    want = sorted((r.doc_id or -1, len(shingles(r.text)), c) for (r, c) in zip(rows, groups(rows).values()))
    got = near_duplicates.near_duplicates(documents).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_family_is_confirmed_in_blocks(spark):
    """A chain of texts, each like its neighbours only, stays one group when its family needs many blocks."""
    words = made_text(5, 400, 10**6).split()
    texts = [" ".join(words[8 * i : 8 * i + 100]) for i in range(30)]
    sets = [shingles(t) for t in texts]
    assert 100 * len(sets[0] & sets[1]) >= 75 * len(sets[0] | sets[1]) and 100 * len(sets[0] & sets[2]) < 75 * len(sets[0] | sets[2])
    rows = spark.createDataFrame([(1, i * 7919 + 13, len(s), t) for i, (s, t) in enumerate(zip(sets, texts))], "family long, set_id long, n_shingles long, text string")
    texts_by_set = rows.select("set_id", "text")
    edges = near_duplicates.family_edges(
        rows.select("family", "set_id", "n_shingles"), lambda m: m.join(texts_by_set, "set_id"), 0.75, 5, block_sets=4
    )
    assert components.connected_components(edges).select("component").distinct().count() == 1


def test_pipeline_step_keeps_one_of_each_group(documents):
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len([i for i in ids if i is not None]) == len({i for i in ids if i is not None})
    assert {900, 901, 902, 903, 908} <= set(ids) and not {1, 2, 904} & set(ids)


def test_ids_do_not_decide_which_texts_stay(spark):
    texts = [made_text(i, 60) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2] + " more"), (3, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[4]), (None, None)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], *rows[3:6], rows[7]], key=str)


def test_components_of_a_long_path(spark):
    ids = [int(x) for x in np.random.default_rng(3).integers(-(2**62), 2**62, 300)]
    edges = spark.createDataFrame([*zip(ids[:-1], ids[1:]), (5, 5), (None, 5)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert len({got[i] for i in ids}) == 1 and got[5] == 5 and len(got) == 301


def test_mix_meets_targets_and_repeats(documents):
    first, second = (mixing.mix_sources(documents).orderBy("doc_id", "row_key").collect() for _ in range(2))
    assert first == second
    assert all(r.size == len(WORD.findall(t)) for r in first for t in [{d.doc_id: d.text for d in documents.collect()}[r.doc_id] or ""])
    assert all(r.taken <= 3 * r.size for r in first)
    total = sum(r.size for r in first)
    targets = {r.source: r.target for r in first}
    assert math.isclose(sum(targets.values()), total)
    assert mixing.mixed_documents(documents).count() == sum(r.copies for r in first)


def test_very_long_documents_leave_no_gap(spark):
    """Short documents could fill every gap, wherever in the order the long ones fall."""
    draw = random.Random(12)
    rows = [(i, "w " * draw.randrange(20, 800), "ab"[i % 2]) for i in range(2000)]
    rows += [(5000 + i, "w " * 60_000, "ab"[i % 2]) for i in range(16)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2):
        mix = mixing.mix_sources(documents, weights=(1, 5), seed=seed).collect()
        for source in "ab":
            own = [r for r in mix if r.source == source]
            assert abs(sum(r.taken for r in own) - own[0].target) <= 20


def test_targets_are_shared_until_none_is_above_its_stop(spark):
    sizes = {"a": 10, "b": 500, "c": 90, "d": 0, "é": 300, None: 100}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        rest = [s for s in order if s not in fixed]
        share = (sum(sizes.values()) - sum(fixed.values())) / sum(weight[s] for s in rest)
        above = [s for s in rest if share * weight[s] > 3 * sizes[s]]
        if not above:
            break
        fixed |= {s: 3 * sizes[s] for s in above}
    want = fixed | {s: share * weight[s] for s in order if s not in fixed}
    assert all(math.isclose(got[s], want[s], abs_tol=1e-9) for s in sizes)


def test_byte_pairs_equal_the_tokenizer_library(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    codec = byte_pairs.BytePairCodec(byte_pairs.tokenizer_description(path))
    draw = random.Random(4)
    letters = [*map(chr, range(0x250)), *" \n\t  ", "'s", "　", "日", "😀", "​"]
    texts = ["".join(draw.choices(letters, k=30)) for _ in range(500)] + ["a" * 3000, "", "x<|endoftext|> y"]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == want and codec.decode(ids) == library.decode(want, skip_special_tokens=False)
    encoded = byte_pairs.encode_texts(documents)
    back = {r.doc_id: r.text for r in byte_pairs.decode_texts(encoded).collect()}
    assert all(back[r.doc_id] == (r.text or "") for r in documents.collect())


def test_training_order_is_a_permutation_and_loses_no_token(documents, scratch):
    for count in (1, 2, 3, 17, 1000):
        assert sorted(training_order.training_places(np.arange(count), count, 3).tolist()) == list(range(count))
    # One text holds the end mark, which only the other encoder reads as a token of its own.
    plain = documents.where("doc_id IS NULL OR doc_id != 907")
    sequences = training_order.training_sequences(plain, length=64, shard_sequences=100)
    rows = sequences.collect()
    assert sorted(r.place for r in rows) == list(range(len(rows)))
    assert all(len(r.tokens) == 128 and r.byte_offset == r.place % 100 * 128 and r.shard == r.place // 100 for r in rows)
    counts = np.bincount(np.frombuffer(b"".join(r.tokens for r in rows), "<u2"), minlength=50257)
    want = np.bincount([i for r in byte_pairs.encode_texts(plain).collect() for i in r.token_ids], minlength=50257)
    assert (counts[:50256] == want[:50256]).all()
    path = os.path.join(scratch, f"shards-{random.random()}")
    training_order.write_shards(sequences, path)
    resumed = training_order.read_from(documents.sparkSession, path, 150, 100).collect()
    assert [r.place for r in resumed] == list(range(150, len(rows)))


def test_quality_tells_noise_from_text(spark):
    noise = [(i, "#$% " * 5 + " ".join(w + "%%%" for w in made_text(i, 60).split()), 0) for i in range(120)]
    good = [(i, made_text(i, 60), 1) for i in range(200, 400)]
    labelled = spark.createDataFrame(noise + good, "doc_id long, text string, quality int")
    model = quality.fit_quality(labelled, sample_bytes=1 << 15)
    fresh = spark.createDataFrame([(1, made_text(1000, 60)), (2, noise[0][1][20:] + "%%%"), (3, None), (4, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.quality_scores(fresh, model).collect()}
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[3] == scores[4] and 0 <= scores[3] <= 1
    kept = {r.doc_id for r in quality.good_documents(fresh, model, 0.5).collect()}
    assert 1 in kept and 2 not in kept
    none = quality.fit_quality(labelled.where("doc_id < 0"))
    assert {r.score for r in quality.quality_scores(fresh, none).collect()} == {0.5}


def test_quality_of_a_text_does_not_depend_on_its_length(spark):
    """The noise is invented. A long text is judged by all of it, not by its beginning."""
    noise = lambda i, words: " ".join(w + "%%%" for w in made_text(i, words).split())
    labelled = [(noise(i, 60), 0) for i in range(120)] + [(made_text(i, 60), 1) for i in range(200, 400)]
    model = quality.fit_quality(spark.createDataFrame(labelled, "text string, quality int"), sample_bytes=1 << 15)
    texts = [made_text(1000, 200_000), noise(1001, 200_000), made_text(1002, 500) + " " + noise(1003, 100_000)]
    scores = {r.doc_id: r.score for r in quality.quality_scores(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), model).collect()}
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] < 0.1


def test_rules_equal_plain_counts(documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in line_frequency.quality_rules(documents).collect():
        words = WORD.findall(texts[r.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen: dict = {}
        for window in windows:
            seen[window] = seen.get(window, 0) + 1
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_frequent_lines_deplete_all_but_one_document(spark):
    menu = "home news sport weather video " * 20
    rows = [(i, f"{menu}\n{made_text(i, 55)}", "a") for i in range(12)] + [(50, f"{menu}\n{made_text(50, 55)}", None)]
    got = line_frequency.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_repeated=100, line_limit=10)
    kept = [r.doc_id for r in got.collect() if r.kept]
    assert len(kept) == 2 and 50 in kept


def test_frequent_lines_stay_in_one_document_only(spark):
    texts = {i: f"{made_text(i, 20)}\n\n  Home News\n{made_text(i + 50, 9)}" for i in range(12)}
    rows = [(i, text, "a", i) for i, text in texts.items()] + [(50, texts[0], None, 1), (51, None, "a", 2), (52, "home news ", "b", 3), (3, texts[3], "a", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, removed int")
    got = line_frequency.without_frequent_lines(documents, line_limit=11).collect()
    assert len(got) == len(rows) and {(r.doc_id, r.removed) for r in got} == {(r[0], r[3]) for r in rows}
    found = {r.doc_id: r.text for r in got}
    assert (found[50], found[51], found[52]) == (texts[0], None, "home news ")
    assert sum(found[i] == texts[i] for i in texts) == 1
    assert all(found[i] in (texts[i], texts[i].replace("\n  Home News", "")) for i in texts)
    assert line_frequency.without_frequent_lines(documents, line_limit=12).exceptAll(documents).isEmpty()


def test_recurring_templates_are_dropped(spark):
    rows = [(i, f"{made_text(i, 60)}\nPage {i} of our site, seen by user{i} today\n{made_text(i + 100, 60)}") for i in range(30)]
    rows += [(100 + i, f"{made_text(500, 40)}\n{made_text(501, 40)}\n{i}") for i in range(30)] + [(200, None), (201, "")]
    got = {r.doc_id: r for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert all(got[i].text == "\n".join(texts[i].split("\n")[::2]) and got[i].n_dropped == 1 for i in range(30))
    assert all(got[i].text == texts[i] and got[i].n_dropped == 0 for i in range(100, 130))
    assert got[200].text is None and got[201].text == ""


def test_lines_of_a_few_unrelated_texts_are_dropped(spark):
    """Near copies count once, so their own lines stay; what unrelated texts share goes from all of them."""
    shared = "all rights of this page are reserved"
    rows = [(i, f"{made_text(i, 60)}\n{shared}") for i in range(3)]
    rows += [(10 + i, f"{made_text(50, 60)}\n{made_text(51, 60)}\n{i}\n{shared}") for i in range(5)]
    rows += [(20 + i, f"{made_text(60 + i, 60)}\nonly two texts have this line") for i in range(2)]
    got = {r.doc_id: r.text for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: text.removesuffix("\n" + shared) for i, text in rows}


def test_short_lines_need_more_texts(spark):
    """Clashing columns pass through; those that the result adds are replaced."""
    rows = [(i, f"{made_text(i, 60)}\nShare this page now\nRead more" if i % 4 else f"{made_text(i, 60)}\nRead more\nshare this page soon", 5, 6) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, text_key int, n_lines int")
    got = {r.doc_id: r for r in line_templates.without_recurring_lines(frame).collect()}
    assert all(r.text_key == 5 and r.n_lines == 3 for r in got.values())
    assert all(got[i].text == text.replace("\nShare this page now", "") for i, text, _, _ in rows)


def test_texts_of_recurring_lines_alone_become_empty(spark):
    lines = [made_text(i, 12) for i in range(6)]
    rows = [(i, "\n".join(lines[(i + k) % 6] for k in (0, 1, 3))) for i in range(6)]
    got = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.text, r.n_lines, r.n_dropped) for r in got} == {("", 3, 3)}


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).astype(np.float32).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)] + [rows[5]]
    rows += [(2000, None), (2100, [float("nan")] * 8), (2200, [None] * 8), (2300, []), (2400, [1.0, 2.0]), (2401, [3.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    usable = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 1024).astype(int) for i, v in rows if i < 2000 or i >= 2400}
    want = set()
    for q in (i for i in usable if i % 100 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:10]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in vector_search.nearest_vectors(frame, block=3).collect()} == want
    assert vector_search.nearest_vectors(frame.limit(0)).count() == 0


def test_languages(spark):
    parts = {"aa": ["ba", "bo", "bi"], "bb": ["zek", "zuk", "zik"]}
    draw = random.Random(8)
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in parts for _ in range(30)] + [("x", None), (None, "aa")], "text string, lang string")
    model = languages.fit_languages(labelled)
    fresh = spark.createDataFrame([(1, text("aa")), (2, text("bb").upper()), (3, None), (4, "12 !? 日"[:4]), (5, "")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.language_of(fresh, model).collect()}
    assert got[1][0] == "aa" and got[2][0] == "bb" and got[1][1] > 0.9
    assert got[3] == got[4] == got[5] == ("und", 0.0)
    assert {r.lang_pred for r in languages.language_of(fresh, languages.fit_languages(labelled.limit(0))).collect()} == {"und"}


def best_passage(scores: list[float]) -> float:
    return max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0.0)


def test_maximal_passages_hold_the_best_one():
    draw = random.Random(6)
    for _ in range(300):
        scores = [draw.choice([-0.5, -0.5, -0.5, 1.0, 2.5]) for _ in range(draw.randrange(1, 25))]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_passages(places, [scores[i] for i in places], -0.5)
        assert all(math.isclose(sum(scores[a : b + 1]), s) for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found[:-1], found[1:]))
        if places:
            assert math.isclose(max(s for _, _, s in found), best_passage(scores))


def all_passages(scores: list[float]) -> set[tuple[int, int]]:
    """The best passage, and all those of what is left on both sides of it."""
    sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
    if not sums or max(sums.values()) <= 0:
        return set()
    a, b = min(sums, key=lambda ab: (-round(sums[ab], 9), ab[1] - ab[0], ab))
    return {(a, b - 1)} | all_passages(scores[:a]) | {(b + x, b + y) for x, y in all_passages(scores[b:])}


def test_maximal_passages_are_all_found():
    draw = random.Random(9)
    for _ in range(300):
        scores = [draw.uniform(0.1, 3.0) if draw.random() < 0.4 else -0.7 for _ in range(draw.randrange(1, 25))]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_passages(places, [scores[i] for i in places], -0.7)
        assert {(a, b) for a, b, _ in found} == all_passages(scores)


def test_dense_passages_are_found_wherever_their_words_stand_before():
    """The insults are invented words, and the model is made by hand."""
    insults = ["grobnak", "snivvel", "plorkhead"]
    known = np.sort(toxicity.words_and_stems([" ".join(insults).encode()])[0][0])
    model = toxicity.ToxicWords(known, np.full(3, 4.0), -0.1, 1.5, -2.0)
    clean = lambda seed: made_text(seed, 150)
    dense = " ".join(insults)
    scattered = " ".join(f"{clean(i)} {word}" for i, word in enumerate(insults))

    def found(text: str) -> list[tuple[int, int]]:
        return [p[:2] for p in toxicity.toxic_passages(toxicity.words_and_stems([text.encode()])[0], model)]

    assert found(f"{clean(4)} {dense}") == [(150, 152)]
    assert found(f"{dense} {clean(4)} {dense} {clean(5)}") == [(0, 2), (153, 155)]
    assert (603, 605) in found(f"{scattered} {clean(5)} {dense} {clean(6)}")
    assert found(f"{scattered} {clean(5)}") == []


def test_stems_are_cut_by_characters():
    stems = [toxicity.words_and_stems([w.encode()])[0][1, 0] for w in ("дуракам", "дураков", "дурно", "дура")]
    assert stems[0] == stems[1] and len(set(stems)) == 3


def test_toxic_texts_are_found(spark):
    """The insults are invented words."""
    insults = ["grobnak", "snivvel", "plorkhead"]
    bad = lambda i: made_text(i, 40) + " " + " ".join(insults) + "! " + made_text(i + 5000, 40)
    labelled = [(bad(i), 1) for i in range(40)] + [(made_text(i, 80), 0) for i in range(100, 400)] + [(None, 1), ("x", None)]
    model = toxicity.fit_toxic_words(spark.createDataFrame(labelled, "text string, toxic int"))
    fresh = spark.createDataFrame([(1, bad(900)), (2, made_text(901, 80)), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.toxicity(fresh, model).collect()}
    assert got[1].score > 0.7 and got[2].score < 0.3 and got[3].score == got[4].score
    (passage,) = got[1].passages
    assert passage.first_word <= 40 and passage.last_word >= 42


def test_rare_insults_that_no_clean_text_has_are_scored(spark):
    """The insult is an invented word."""
    labelled = [(made_text(i, 200) + (" grobnak" if i < 5 else ""), int(i < 200)) for i in range(2000)]
    model = toxicity.fit_toxic_words(spark.createDataFrame(labelled, "text string, toxic int"))
    assert toxicity.words_and_stems([b"grobnak"])[0][0, 0] in model.words
