"""Merkle manifest, exact copies and spelling variants against brute force, odd rows included. All rows are made up for the test."""

import hashlib
import random
import re
from collections import Counter

import pytest

from turnstile.llm import exactdedup, manifest, spelling

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of (digest, keys) nodes, and each key's digests beside its path."""
    path = {key: [] for _, keys in nodes for key in keys}
    while len(nodes) > 1:
        runs = [nodes[at:at + 8] for at in range(0, len(nodes), 8)]
        for run in runs:
            for place, (_, keys) in enumerate(run):
                for key in keys:
                    path[key].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1:])))
        nodes = [(sha("".join(d for d, _ in run)), [key for _, keys in run for key in keys]) for run in runs]
    return nodes[0][0], path


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 9}, {"a": 600, "b": 64, None: 8, "c": 65, **{f"g{i}": 1 for i in range(9)}}])
def test_proofs(spark, sizes):
    rows = [(group, key, sha(f"{group}{key}"), "x") for group, n in sizes.items() for key in range(n)]
    random.Random(2).shuffle(rows)
    groups = {g: tree([(sha(f"{g}{key}"), [(g, key)]) for key in range(sizes[g])]) for g in sorted(sizes, key=lambda g: (g is not None, g or ""))}
    root, upper = tree([(digest, list(path)) for digest, path in groups.values()])
    out = manifest.merkle_proofs(spark.createDataFrame(rows, "group string, key long, leaf string, place_name string"))
    out = out.withColumns({"folded": manifest.folded(out.leaf, out.path), "proof": manifest.proof_digest(out.path)}).collect()
    assert len(out) == len(rows)
    for r in out:
        path = groups[r.group][1][r.group, r.key] + upper[r.group, r.key]
        assert [tuple(step) for step in r.path] == path and r.proof == sha("".join(b + a for b, a in path))
        assert (r.subroot, r.root, r.folded) == (groups[r.group][0], root, root)


def test_proofs_of_empty_and_repeated_rows(spark):
    schema = "group string, key long, leaf string"
    assert manifest.merkle_proofs(spark.createDataFrame([], schema)).count() == 0
    out = manifest.merkle_proofs(spark.createDataFrame([(None, None, "x"), (None, None, "x"), (None, 1, "y")], schema)).collect()
    assert len(out) == 3 and len({r.root for r in out}) == 1 and out[0].root == sha("xxy")


def test_trie_gives_each_string_one_number():
    draw, trie, numbers = random.Random(4), exactdedup.Trie(), {}
    for _ in range(5000):
        text = bytes(draw.choice(b"ab") for _ in range(draw.randrange(12)))
        assert trie.add(text) == numbers.setdefault(text, len(numbers))
    gone = dict((text, number) for number, text in trie.give_up())
    assert gone and all(numbers[text] == number for text, number in gone.items())
    assert all(trie.add(text) == (-1 if text in gone else number) for text, number in numbers.items())


@pytest.mark.parametrize("held_bytes", [1 << 27, 40])
def test_exact_copies(spark, held_bytes):
    draw = random.Random(9)
    texts = [None, "", " \n", "a b", "ab", "a b", "x" * 5000, "x" * 4999 + " x", "é", "é"] + ["".join(draw.choice("ab \t") for _ in range(9)) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "ab", "clash"), (3, "a b", "clash"), (None, "lonely", "clash")]
    groups = {}
    for row, (key, text, _) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), key is None, key or 0, row))
    want = Counter()
    for text, members in groups.items():
        best = min(members)
        want.update((rows[m[3]][0], rows[best[3]][0], len(members), sha(text)) for m in members)
    out = exactdedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3), held_bytes=held_bytes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out) == want
    assert sum(r.kept for r in out) == len(groups) and all(r.doc_id == r.keep_id for r in out if r.kept)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("indexed", [spelling.INDEXED_WORDS, 40])
def test_spelling_variants(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED_WORDS", indexed)
    draw = random.Random(7)
    words = {"".join(draw.choice("aabé") for _ in range(draw.randrange(5, 10))): draw.choice([1, 5, 6, 30, 200]) for _ in range(250)}
    words |= {"colour": 900, "color": 50, "colouur": 5, "kolour": 100, "Kolouré": 7, "aaaaaa": 5, "aaaaaaa": 30}
    text = [w for w, n in words.items() for _ in range(n)]
    draw.shuffle(text)
    docs = spark.createDataFrame([(" ".join(text[at::9]),) for at in range(9)] + [(None,), ("",), ("1 2, !",)], "text string")
    counts = {w: n for w, n in Counter(w.replace("K", "k") for w in text).items() if len(w) >= 6 and n >= 5}
    found = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        others = sorted((w for w in counts if near(w, word)), key=lambda w: (-counts[w], w))
        form = others[0] if others and counts[others[0]] >= 5 * n else None
        forms[word] = form
        assert (found[word].form, found[word].n, found[word].n_near, found[word].form_n) == (form, n, len(others), counts.get(form))
    for word in counts:
        end = word
        while forms[end]:
            end = forms[end]
        assert found[word].root == end
    assert found["kolouré"].root == "colour"
    assert spelling.spelling_variants(docs.where("text = ''")).count() == 0
