"""Text operators against brute force, the tokenizer libraries and held-out rows.

All documents here are made up for the tests.
"""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from turnstile.llm import contamination, language, quality, sentencepieces, simhash, stages, tokencounts, tokenfiles

DOC = "doc_id long, text string, lang string, score string, id string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("aeioudnrst") for _ in range(RANDOM.randint(2, 9))) for _ in range(300)]
ODD = [None, "", " ", "\n\t", "12 34 !!", "a", "A b", "a  b   c ", "\0x y", "é ñ 日本語 😀", "x" * 3000, "one two three four five " * 400]


def prose(words: int, vocabulary=WORDS) -> str:
    return " ".join(RANDOM.choice(vocabulary) for _ in range(words))


def table(spark, texts, langs=None):
    """Documents with columns whose names clash with those of results."""
    rows = [(i, t, langs[i] if langs else "en", "s", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="module")
def texts():
    base = [prose(RANDOM.randint(1, 60)) for _ in range(60)]
    return [*base, *base[:10], *ODD]


def by_id(df):
    rows = {row.doc_id: row for row in df.collect()}
    return [rows[i] for i in sorted(rows)]


def test_sentencepiece_ids_are_the_librarys_and_decode_to_the_text(spark, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=sentencepieces.default_model())
    out = sentencepieces.decode_pieces(sentencepieces.encode_pieces(table(spark, texts), sentencepieces.default_model(), ["doc_id"]), sentencepieces.default_model())
    for row, text in zip(by_id(out), texts, strict=True):
        assert row.token_ids == library.encode(text or "")
        assert row.decoded == (text or "")
    together = sentencepieces.encode_pieces(table(spark, texts), sentencepieces.default_model(), ["doc_id"], decoded=True)
    assert by_id(together) == by_id(out)


def test_token_counts_are_those_of_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=sentencepieces.default_model())
    out = by_id(tokencounts.count_tokens(table(spark, texts), sentencepieces.default_model()))
    assert [row.n_tokens for row in out] == [len(library.encode(t or "")) for t in texts]


def test_token_files_give_back_the_ids(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*texts, "one <|endoftext|> two", "  <|endoftext|><|endoftext|>x\n\n y", "\n a\t b\u00a0 c \n"]
    store = tokenfiles.write_tokens(table(spark, texts).repartition(5), path, end_id=2)
    start = 0
    for row, text in zip(by_id(tokenfiles.read_tokens(store)), texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 3, 3, 900], list(range(50)), sorted(RANDOM.randrange(10**9) for _ in range(999))])
def test_elias_fano_round_trip(values):
    coded = tokenfiles.EliasFano.from_bytes(tokenfiles.EliasFano.encode(np.array(values)).to_bytes())
    order = RANDOM.sample(range(len(values)), len(values))
    assert coded.select(np.array(order, int)).tolist() == [values[i] for i in order]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_links_are_all_pairs_within_three_bits(spark):
    prints = {RANDOM.getrandbits(64) for _ in range(60)}
    for seed in list(prints)[:40]:
        for bits in range(6):
            prints.add(seed ^ sum(1 << b for b in RANDOM.sample(range(64), bits)))
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    near = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert len(near) > 100 and {tuple(row) for row in found.collect()} == near


def test_simhash_groups_against_brute_force(spark, texts):
    texts = [*texts, *(t + " end" for t in texts[:30])]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for p, g in zip(prints, group) if (p ^ own).bit_count() <= 3) for own in prints]
    out = by_id(simhash.simhash_groups(table(spark, texts)))
    assert [(row.fingerprint, row.component_id) for row in out] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_contamination_against_brute_force(spark):
    items = [prose(n) for n in (5, 9, 30, 41, 64, 90)] + [None, "", "Only three words", "zebra"]
    cut = items[3].split()
    docs = [prose(200), f"{prose(3000)} {items[2].upper()}, {prose(50)}", items[0], items[1] + "\n" + items[4],
            " ".join(cut[:34]), " ".join(cut[:30]), " ".join(cut[4:]) + " x", *ODD, "only three: words", "three only words", f"{prose(40)} zebra {prose(9)}"]

    def words(text):
        return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()

    def shingles(text, size):
        return {tuple(words(text)[i:i + size]) for i in range(len(words(text)) - size + 1)}

    want = set()
    for i, item in enumerate(items):
        if size := min(5, len(words(item))):
            own = shingles(item, size)
            want |= {(d, i) for d, doc in enumerate(docs) if len(shingles(doc, size) & own) >= 0.8 * len(own)}
    found = contamination.find_contamination(table(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert len(want) >= 7 and {(row.doc_id, row.item_id) for row in found.collect()} == want


def test_language_of_held_out_texts(spark):
    letters = {"en": "abcdefth", "de": "aeinschz", "fr": "aeéèloux", "es": "aeiorñsd"}
    words = {lang: ["".join(RANDOM.choice(own) for _ in range(5)) for _ in range(200)] for lang, own in letters.items()}
    langs = [lang for lang in letters for _ in range(60)]
    docs = table(spark, [prose(30, words[lang]) for lang in langs], langs)
    model = language.train_language_model(docs.where("doc_id % 3 != 0"))
    out = by_id(language.identify_language(docs, model, ["doc_id", "lang", "score"]).drop("score"))
    held = [row for row in out if row.doc_id % 3 == 0]
    assert sum(row.lang == row.lang_pred for row in held) >= 0.95 * len(held)
    odd = by_id(language.identify_language(table(spark, ODD), model, ["doc_id"]))
    assert [row.lang_pred == "und" for row in odd] == [not any(c.isalpha() for c in t or "") for t in ODD]
    assert all(0 <= row.score <= 1 for row in odd)


def test_language_stage_keeps_what_it_can_tell(spark):
    # Made up: the last four texts are symbols with one letter, another script, no letter and null.
    lines = [prose(30) for _ in range(60)] + ["### 12 $$ " * 20 + "q", "все люди рождаются свободными " * 4, "12 34", None]
    kept = lambda langs: [row.doc_id for row in by_id(stages.keep_known_languages(spark, table(spark, lines, langs), ""))]
    assert kept(["en"] * 60 + [None] * 4) == list(range(60))
    assert kept([None] * 64) == list(range(62))


def test_quality_of_held_out_texts(spark):
    # "vile", "nasty" and "###" stand for what makes a text toxic or poor.
    grades = [i % 3 for i in range(450)]
    marks = (("vile", "nasty"), ("w###", "q###"), ("",))
    docs = table(spark, [f"{prose(25)} {RANDOM.choice(marks[g])} {prose(9)}" for g in grades])
    rated = spark.createDataFrame(list(enumerate(grades)), "doc_id long, grade int")
    model = quality.train_quality_model(docs, rated.where("doc_id >= 150"))
    out = by_id(quality.grade_texts(docs, model, ["doc_id"]))[:150]
    right = sum((row.p_not_toxic > 0.5) + (row.p_good > 0.5) == g for row, g in zip(out, grades))
    assert right >= 0.95 * 150 and all(row.p_not_toxic >= row.p_good for row in out)
    assert len(by_id(quality.grade_texts(table(spark, ODD), model, ["doc_id"]))) == len(ODD)


def test_crc_matches_sql(spark):
    assert spark.sql("select crc32(cast('17' as binary))").first()[0] == zlib.crc32(b"17")
