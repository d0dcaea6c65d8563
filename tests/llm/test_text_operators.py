"""Quality rules, shards, secrets, licences, test items, near duplicates and toxicity on small made-up texts."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
from made_up import WORDS, prose
from pyspark.sql import functions as F

from stylepulse.llm import jaccard, licences, toxicity
from stylepulse.llm.decontamination import drop_leaks, fewest_edits, find_test_items
from stylepulse.llm.jaccard import Shingler, _meet, group_near_duplicates, keep_one_of_each
from stylepulse.llm.licences import find_licences
from stylepulse.llm.quality import ablate_policy, keep_good, measure_text, rule_ledger
from stylepulse.llm.secrets import BASE_KINDS, find_secrets, redact_secrets, trigram_query
from stylepulse.llm.shards import balance_shards


def test_repeated_words_match_a_count_by_position():
    for seed in range(60):
        words = [WORDS[ord(c) % 4] for c in prose(seed, seed)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert measure_text(" ".join(words))[5] == len(inside)


def test_ledger_and_policies(odd_docs, no_docs):
    rows = rule_ledger(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["doc_id"]: r["n_words"] for r in rows}[0] == 0
    kept = keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows if not r["failures"]}
    report = {r["rule"]: r for r in ablate_policy(rule_ledger(odd_docs), "web-1").collect()}
    assert report["capitals"]["n_only_this_rule"] == 1
    assert rule_ledger(no_docs).count() == keep_good(no_docs).count() == 0


def test_shards_are_even_and_gapless(spark, no_docs, odd_docs):
    docs = spark.createDataFrame([(i, prose(i if i % 3 else 0, 40 + i % 50)) for i in range(3000)], "doc_id long, text string")
    rows = balance_shards(docs, 5).collect()
    assert len(rows) == 3000
    sizes = Counter()
    for shard in range(5):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
        sizes[shard] = sum(r["size"] for r in rows if r["shard"] == shard)
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert balance_shards(odd_docs, 3).count() == odd_docs.count()
    assert balance_shards(no_docs, 3).count() == 0


def test_copies_stay_in_one_shard_that_has_room(spark):
    # Groups of 30 and 60 copies among 1,000 rows; a shard has room for 100.
    texts = [prose(500 + g, 40) for g, n in enumerate([30] * 8 + [60] * 4) for _ in range(n)] + [prose(600, 40)] * 250
    texts += [prose(1000 + i, 40) for i in range(1000 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards: dict[str, set[int]] = {}
    rows = balance_shards(docs, 10).collect()
    for r in rows:
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(shards.pop(texts[480])) > 2
    assert {len(s) for s in shards.values()} == {1}
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 10 and max(sizes.values()) < 1.2 * min(sizes.values())


def test_trigram_queries():
    assert trigram_query("ab[cd]e") == [{frozenset({"abc", "bce"}), frozenset({"abd", "bde"})}]
    assert trigram_query("[0-9a-f]{32,}") == []
    assert trigram_query("Key.*[xy]?value") == [{frozenset({"key"})}, {frozenset({"val", "alu", "lue"})}]


def test_secrets_match_a_search_of_every_text(spark, odd_docs, no_docs):
    # Made-up credentials.
    texts = [
        'PassWord = "abcdefgh1" é token:short token=token:abcdefghij',
        "🙂 AKIAABCDEFGHIJKL12 AKIASHORT " + "0af9" * 9 + " x",
        "api_key: " + "ab12" * 8,
        "tokens and secrets without a value",
        "-----BEGIN RSA PRIVATE KEY-----",
        None,
    ]
    patterns = {
        "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), m.end(), kind) for kind, (p, g, n) in patterns.items() for m in re.finditer(p, text or "") if len(m[g]) >= n]
        assert [s for s in found[i] if s[2] in BASE_KINDS] == sorted(expected, key=lambda s: (s[0], BASE_KINDS.index(s[2])))
    assert [s[2] for s in found[4]] == ["private_key"]
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()}
    assert clean[1] == "🙂 [access] AKIASHORT [hex] x"
    assert clean[2] == "[assign]"
    assert clean[3] == texts[3] and clean[5] is None
    same = redact_secrets(odd_docs)
    assert same.columns == odd_docs.columns and sorted(map(str, same.collect())) == sorted(map(str, odd_docs.collect()))
    assert find_secrets(no_docs).count() == 0


def test_no_part_of_a_private_key_is_left(spark):
    # Made-up keys: random letters between the usual marks.
    rng = np.random.default_rng(8)
    lines = ["".join(rng.choice(list("ABCXYZabcxyz0189+/"), n)) for n in [64] * 400 + [21]]
    body = "\n".join(lines)
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    pgp = "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: GnuPG v1\n\n"
    cases = {
        f"one\n{begin}\n{body}\n{end}\ntwo": "one\n[private_key]\ntwo",
        f"one\n{begin}\n{headers}{body}\n{end}\ntwo": "one\n[private_key]\ntwo",
        f"{pgp}{body}\n=aB3d\n-----END PGP PRIVATE KEY BLOCK-----\ntwo": "[private_key]\ntwo",
        '{"k": "' + f"{begin}\n{body}\n{end}\n".replace("\n", "\\n") + '"}': '{"k": "[private_key]\\n"}',
        f"{begin}\n{body}": "[private_key]",
        f"{begin}\r\n{headers}{body}\n\nTwo more words": "[private_key]\n\nTwo more words",
        f"{pgp}{body}\n=aB3d\nTwo more words": "[private_key]\nTwo more words",
        f"{begin} {body} two more".replace("\n", " "): "[private_key] two more",
        f"{begin}\n{body}\nTwo words\n{begin}\n{body}\n{end}": "[private_key]\nTwo words\n[private_key]",
        f"A key starts with {begin} and then has more lines": "A key starts with [private_key] and then has more lines",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()}
    assert [clean[i] for i in range(len(cases))] == list(cases.values())


def test_a_long_list_of_hashes_is_redacted(spark):
    # Made-up checksums; the text has about ten million letters.
    rng = np.random.default_rng(9)
    lines = [f"{rng.bytes(32).hex()}  file-{i}.é" for i in range(30_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines), 5)], "doc_id long, text string, _id int")
    (row,) = redact_secrets(docs).collect()
    assert row["text"] == "\n".join(f"[hex]  file-{i}.é" for i in range(30_000)) and row["_id"] == 5


def test_licences_come_from_the_text_or_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/one.py", "x = 1"),
        ("a/d/COPYING.txt", "Licensed under the Apache License, Version 2.0"),
        ("a/d/two.py", "y = 2"),
        ("a/d/three.py", "z = 3\nLicensed under CC BY-NC 4.0."),
        ("e/four.py", "We need a driving license to go."),
        ("five.py", None),
        (None, "Released under the MIT License."),
    ]
    found = {r["path"]: (r["licence"], r["origin"], r["from_folder"]) for r in find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "text", None),
        "a/b/c/one.py": ("MIT", "folder", "a"),
        "a/d/COPYING.txt": ("Apache-2.0", "text", None),
        "a/d/two.py": ("Apache-2.0", "folder", "a/d"),
        "a/d/three.py": ("CC-BY-NC-4.0", "text", None),
        "e/four.py": (None, None, None),
        "five.py": (None, None, None),
        None: (None, None, None),
    }


def test_standard_notices_are_known_as_files_carry_them(spark):
    notices = Path(licences.__file__).parent / "notices"

    def header(name: str, mark: str, width: int) -> str:
        paragraphs = (notices / f"{name}.txt").read_text().split("\n\n")
        lines = [line for p in ["Copyright (C) 2020 A. Writer", *paragraphs] for line in [*textwrap.wrap(" ".join(p.split()), width), ""]]
        return "\n".join(f"{mark} {line}".rstrip() for line in lines) + "\n\nx = 1\n"

    headers = ["GPL-3.0", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "MPL-2.0", "Apache-2.0", "CC-BY-4.0", "CC-BY-SA-4.0"]
    files = [(f"{n}/{i}.py", header(f"{n}_header", mark, width)) for n in headers for i, (mark, width) in enumerate([("#", 60), ("//", 76), ("", 50)])]
    files.append(("Apache-2.0/asf.py", header("Apache-2.0_foundation-header", "#", 70)))
    texts = ["GPL-3.0", "GPL-2.0", "LGPL-3.0", "MPL-2.0", "Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause"]
    files += [(f"{n}/LICENSE", "Copyright 2020 A. Writer\n\n" + (notices / f"{n}_text.txt").read_text()) for n in texts]
    files.append(("GPL-3.0/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"))
    found = find_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["origin"]) for r in found} == {path: (path.split("/")[0], "text") for path, _ in files}


def test_edit_distance_to_the_best_part():
    rng = np.random.default_rng(5)
    for _ in range(300):
        item, text = ("".join(rng.choice(list("abc"), rng.integers(a, 14))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            last, row = row, [i]
            for j, y in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert fewest_edits(item, text) == min(row)


def test_leaks_are_found_with_a_few_edits(spark, odd_docs, no_docs):
    item = prose(50, 30)
    typos = item.replace("a", "o", 2)
    texts = [prose(51, 50) + " " + item + " " + prose(52, 9), typos, item.upper().replace(" ", "!! "), item[: len(item) // 2], prose(53, 90), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(7, item), (8, None), (9, "short"), (10, prose(54, 30))], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in find_test_items(docs, tests).collect()} == {(0, 7, 0), (1, 7, 2), (2, 7, 0)}
    assert {r["doc_id"] for r in drop_leaks(docs, tests).collect()} == {3, 4, 5}
    assert drop_leaks(odd_docs, tests).count() == odd_docs.count()
    assert find_test_items(no_docs, tests).count() == find_test_items(docs, tests.filter("item_id < 0")).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    # Made-up test items and texts.
    items = ["Who is Ada?", "12 + 7 = ?", "天空是什么颜色？", "cat", "?!"]
    texts = ["So, who is  ADA, then", "who is Adam", "is 12+7 more", "12, 7 and 12-7", "他问天空是什么\n颜色。", "concatenate", "a cat!", None, "?!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {tuple(r) for r in find_test_items(docs, tests).collect()} == {(0, 0, 0), (2, 1, 0), (4, 2, 0), (6, 3, 0)}
    assert {r["doc_id"] for r in drop_leaks(docs, tests).collect()} == {1, 3, 5, 7, 8}
    common = spark.createDataFrame([(i, "a cat" if i else "a dog", i) for i in range(20)], "doc_id long, text string, _leak int")
    assert [tuple(r) for r in drop_leaks(common, tests).collect()] == [(0, "a dog", 0)]


def _groups(rows) -> set[tuple[int, int, int]]:
    """Sizes and components by comparing all pairs."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {(key, len(x), group[key]) for key, x in sets.items()}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, odd_docs, no_docs):
    texts = [None, "", "One two", "one TWO", "one two three"]
    for seed in range(6):
        words = prose(100 + seed, 60 + 40 * seed).split()
        for cut in range(0, 12):  # a chain in which only neighbours are near
            texts.append(" ".join([*words[cut * 3 :], *prose(200 + seed * 20 + cut, cut * 3 + 1).split()]))
    docs = spark.createDataFrame([(i * 7 % 101, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = group_near_duplicates(docs)
    assert {tuple(r) for r in got.collect()} == _groups(docs.collect())
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    expected = {component for _, _, component in _groups(odd_docs.select("doc_id", "text").collect())}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(expected)
    assert group_near_duplicates(no_docs).count() == 0


def test_links_between_families_of_near_copies_are_found(spark):
    rng, texts = random.Random(7), []
    for seed in range(8):  # two families each, whose members are near the limit of each other
        first = prose(500 + seed, 150).split()
        second = [*first[: 126 + seed], *prose(600 + seed, 24 - seed).split()]
        for base in (first, second):
            for _ in range(12):
                at = rng.randrange(len(base) - 10)
                texts.append(" ".join([*base[:at], *prose(rng.randrange(10**6), rng.randrange(3)).split(), *base[at + rng.randrange(3) :]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in group_near_duplicates(docs).collect()} == _groups(docs.collect())


def test_edited_copies_meet_their_original_and_not_each_other(spark, monkeypatch):
    rng, n, pairs = random.Random(11), 400, []
    original = prose(900, 150).split()
    texts = [" ".join(original)]
    for copy in range(n):  # made-up misspellings, in half of the copies too many for a link
        edited = list(original)
        for at in rng.sample(range(len(original)), rng.randrange(1, 9)):
            edited[at] += f"x{copy}"
        texts.append(" ".join(edited))
    store = jaccard.stored

    def counted(df, name):
        table = store(df, name)
        if name.endswith("-pairs"):
            pairs.append(table.count())
        return table

    monkeypatch.setattr(jaccard, "stored", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in group_near_duplicates(docs).collect()} == _groups(docs.collect())
    assert sum(pairs) < 4 * n


def test_pages_with_a_common_frame_never_meet(spark):
    frame, n = prose(700, 850), 300
    docs = spark.createDataFrame([(i, f"{frame} page{i} {prose(800 + i, 150)}") for i in range(n)], "doc_id long, text string")
    shingler, rows = Shingler(), []
    for r in docs.collect():
        found = shingler.shingles(r["text"])
        own = np.isin(found, shingler.shingles(frame), invert=True)  # the page's own shingles are the rarest
        kept = len(found) - (80 * len(found) + 99) // 100 + 1
        rows += [(int(s), r["doc_id"], len(found), at, r["doc_id"]) for at, s in enumerate(found[np.argsort(~own, kind="stable")][:kept].view(np.int64))]
    members = spark.createDataFrame(rows, "shingle long, set_id long, size int, position int, component long")
    assert members.groupBy("shingle").count().filter(f"count = {n}").count() > 0
    assert _meet(members, F.struct("set_id", "component")).count() == 0
    assert group_near_duplicates(docs).filter("component_id <> doc_id").count() == 0


def test_copies_are_removed_by_text_not_by_id(spark):
    a, b, c, d = (prose(seed, 60) for seed in range(400, 404))
    rows = [(1, a), (5, a), (5, b), (6, c), (6, c), (7, c), (None, c), (None, d), (None, d + " end"), (8, ""), (9, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept if r["doc_id"]) == Counter([(1, a), (5, b), (6, c), (8, ""), (9, None)])
    assert [r["text"] in (d, d + " end") for r in kept if r["doc_id"] is None] == [True]


def test_toxicity_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    train, held_out = labels.filter("doc_id % 4 <> 0"), labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "label")
    rows = toxicity.score_severity(docs, toxicity.train_on_labels(docs, train)).join(held_out, "doc_id").collect()
    toxic, clean = [r["toxic"] for r in rows if r["label"]], [r["toxic"] for r in rows if not r["label"]]
    assert np.mean(toxic) > 0.75
    assert np.mean(clean) < 0.01


def test_severity_is_ordered_and_defined_for_odd_texts(odd_docs, no_docs):
    texts = [Counter(t.split()) for t in ["calm day", "calm rude", "rude awful", "calm"] * 20]
    model = toxicity.fit_severity(texts, np.array([0, 1, 2, 0] * 20), ["rude", "awful"])
    assert (np.diff(model.thresholds) > 0).all()
    severity = [model.chances(t).sum() for t in ("calm", "rude", "rude awful")]
    assert severity == sorted(severity)
    assert toxicity.score_severity(odd_docs, model).count() == odd_docs.count()
    assert toxicity.score_severity(no_docs, model).count() == 0


def test_a_model_without_labels_finds_nothing(spark, odd_docs):
    model = toxicity.train_on_labels(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not any(r["toxic"] for r in toxicity.score_severity(odd_docs, model).collect())
