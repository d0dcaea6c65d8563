"""Repeated passages, token links and hard negatives against plain comparisons; all texts and vectors are made up."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from made_up import prose
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stylepulse.llm.alignment import align_tokenizers, count_pairs, default_piece_model, index_links, pack_postings, unpack_postings
from stylepulse.llm.negatives import mine_hard_negatives
from stylepulse.llm.repeats import WINDOW, find_repeats, remove_repeats
from stylepulse.llm.tokens import default_vocabulary


def _without_repeats(texts: list[str | None]) -> list[tuple[int, int, str]]:
    """Words, removed words and the rest of each text, by counting every window."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in words for i in range(len(w) - WINDOW + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - WINDOW + 1) if seen[tuple(w[i : i + WINDOW])] > 1 for j in range(i, i + WINDOW)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def test_repeats_equal_a_count_of_all_windows(spark):
    shared, other = prose(900, 60), prose(901, 36)
    texts = [None, "", "one two", shared, "a " + shared, " ".join(shared.split()[:34]), " ".join(shared.split()[:35]), f"{other} x {other}", "la " * 90]
    texts += [f"{prose(910 + i, 40)} {' '.join(shared.split()[i : 40 + 2 * i])} {prose(930 + i, 9)}" for i in range(12)]
    texts += [prose(950, 200)] * 3 + [prose(950, 200).replace("ba", "BA", 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r["id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(docs, "id").collect()}
    assert [got[i] for i in range(len(texts))] == _without_repeats(texts)
    spans = Counter()
    for r in find_repeats(docs, "id").collect():
        assert r["end_word"] - r["first_word"] >= WINDOW
        spans[r["id"]] += r["end_word"] - r["first_word"]
    assert spans == Counter({i: n for i, (_, n, _) in got.items() if n})


def test_repeats_of_odd_rows(spark, odd_docs, no_docs):
    rows = remove_repeats(odd_docs).collect()
    expected = _without_repeats([r["text"] for r in odd_docs.collect()])
    assert Counter((r["n_words"], r["n_removed"], r["kept_text"]) for r in rows) == Counter(expected)
    assert remove_repeats(no_docs).count() == find_repeats(no_docs).count() == 0
    # Ids may be missing or used twice for different texts.
    a, b = prose(970, 50), prose(971, 50)
    big = 2**53 + 1
    rows = remove_repeats(spark.createDataFrame([(None, a), (big, a), (big, b), (None, b + " end")], "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["n_removed"]) for r in rows) == Counter([(None, 50), (big, 50), (big, 50), (None, 50)])


def _links(texts: list[str | None]) -> list[tuple]:
    """The links of each text by walking over both token lists."""
    a_side, b_side = Tokenizer.from_file(default_vocabulary()), SentencePieceProcessor(model_file=default_piece_model())
    a_side.encode_special_tokens = True
    digests, links = [], []
    for text in texts:
        groups, at, found = [([], [])], [0, 0], []
        if text:
            full = f" {text}"
            ends_a = [len(full[: e].encode()) for _, e in a_side.encode(full, add_special_tokens=False).offsets]
            sides = [list(zip(a_side.encode(full, add_special_tokens=False).ids, ends_a)), []]
            end = 0
            for i in b_side.encode(text):
                end += 1 if b_side.is_byte(i) else len(b_side.id_to_piece(i).replace("▁", " ").encode())
                sides[1].append((i, end))
            while at != [len(s) for s in sides]:
                side = 0 if at[1] == len(sides[1]) or (at[0] < len(sides[0]) and sides[0][at[0]][1] <= sides[1][at[1]][1]) else 1
                groups[-1][side].append(sides[side][at[side]][0])
                at[side] += 1
                if all(at) and sides[0][at[0] - 1][1] == sides[1][at[1] - 1][1]:
                    groups.append(([], []))
            found = [(x, y) for a, b in groups for x in a for y in b]
        groups.pop()
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digests.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found), hashlib.sha256(written.encode()).hexdigest() if text else ""))
        links.append(found)
    docs = Counter(pair for found in links for pair in set(found))
    best = {a: max(n for (x, _), n in docs.items() if x == a) for a, _ in docs}
    return [(*d[:4], sum(docs[p] == best[p[0]] for p in f), sum(docs[p] for p in f), d[4]) for d, f in zip(digests, links)]


def test_token_links_equal_a_walk_over_both_lists(spark, no_docs):
    # Plain letters only: the walk takes byte ends from character offsets.
    texts = [None, "", "a", "</s> <|endoftext|> done", "x" * 300, " " * 70, "a\n\n b\tc", *[prose(980 + i, 60) for i in range(9)], prose(980, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, default_vocabulary(), default_piece_model()).collect()}
    assert [rows[i] for i in range(len(texts))] == _links(texts)
    assert align_tokenizers(no_docs, default_vocabulary(), default_piece_model()).count() == 0
    # A text that a vocabulary cannot write back has no tokens; other scripts have.
    odd = spark.createDataFrame([(1, "a▁b"), (2, "é 中 🙂")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in align_tokenizers(odd, default_vocabulary(), default_piece_model()).collect()}
    assert tuple(rows[1])[1:] == (0, 0, 0, 0, 0, 0, "") and rows[2]["n_links"] == rows[2]["count_sum"] > 0
    pairs = count_pairs(index_links(odd, default_vocabulary(), default_piece_model())).collect()
    assert all(r["n_docs"] == 1 and r["is_best"] for r in pairs)


@pytest.mark.parametrize("n_docs", [40, 3000, 65_536])
def test_postings_round_trip(n_docs):
    rng = np.random.default_rng(n_docs)
    keys = np.unique(rng.zipf(1.4, 30_000).clip(max=500).astype(np.uint64) << np.uint64(16) | rng.integers(0, n_docs, 30_000).astype(np.uint64))
    times = np.minimum(rng.zipf(1.6, len(keys)), 70_000)
    table = pa.table(pack_postings(keys, times))
    row, doc, again = unpack_postings(table)
    assert (table["pair"].to_numpy()[row].astype(np.uint64) << np.uint64(16) | doc.astype(np.uint64) == keys).all()
    assert (again == times).all()


def test_hard_negatives_equal_a_comparison_with_all_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.05, 8)).tolist(), int(rng.integers(0, 4))) for i in range(3000)]
    rows[40:60] = [(i, rows[40][1], i % 4) for i in range(40, 60)]
    odd = [(5000, None, 1), (5001, [0.1] * 7 + [None], 1), (5002, [float("nan")] * 8, 1), (5003, rows[0][1], None), (5004, [float("inf")] * 8, 2), (None, rows[0][1], 1), rows[7], rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4)
    got = mine_hard_negatives(table, "id % 50 = 0")
    vectors = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    labels, expected = np.array([r[2] for r in rows]), set()
    for a in range(0, 3000, 50):
        scores = vectors @ vectors[a]
        order = np.lexsort((np.arange(3000), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            expected |= {(a, int(p), k + 1, int(i), int(scores[p]), int(scores[i])) for k, i in enumerate(fits)}
    assert {tuple(r) for r in got.collect()} == expected and expected
    assert mine_hard_negatives(table.filter("vec_id < 0"), "id % 50 = 0").count() == 0


def test_only_the_sizes_of_leaves_are_broadcast(spark):
    rows = [(i, i % 3, [float(i % 7), 1.0]) for i in range(200)]
    found = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label long, embedding array<double>"), "id % 50 = 0")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in plan
    assert plan.count("BroadcastHashJoin") == 2
