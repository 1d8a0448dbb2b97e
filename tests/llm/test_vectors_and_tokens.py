"""Vector codes, token alignment and sequence packing on small rows, against brute force."""

from __future__ import annotations

import functools
import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from planwatch.llm.alignment import Aligner, alignment_report, read_vocabularies, token_bytes
from planwatch.llm.packing import Packer, cut_lengths, pack_documents
from planwatch.llm.vector_codes import compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def brute_codes(rows: list[tuple]) -> dict[int, tuple]:
    """Codes by plain search over all entries, in whole numbers."""
    kept = {
        i: [math.floor(256 * np.float32(x).item()) for x in v]
        for i, v, *_ in rows
        if v and len(v) == 32 and all(x is not None and math.isfinite(x) for x in v)
    }
    parts = {i: [v[p : p + 2] for p in range(0, 32, 2)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:64]] for p in range(16)]

    def near(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            found = defaultdict(list)
            for vector in parts.values():
                found[near(vector[p], book)[1]].append(vector[p])
            books[p] = [[sum(c) // len(c) for c in zip(*found[k], strict=True)] if k in found else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    ends = {i: [near(vector[p], books[p]) for p in range(16)] for i, vector in parts.items()}
    labels = {r[0]: r[2] for r in rows}
    by_label = Counter()
    for i, found in ends.items():
        by_label[labels[i]] += sum(d for d, _ in found)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), by_label[labels[i]], digest) for i, f in ends.items()}


@pytest.mark.parametrize("count", [300, 20])
def test_vector_codes_equal_plain_search(spark, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.gauss(0, 0.2)]) for _ in range(32)], rng.choice([None, 1, 2]), "x") for i in range(count)]
    rows += [(1000 + i, rows[3][1], 1, None) for i in range(30)]
    odd = [None, [], [1.0] * 31 + [None], [1.0] * 31 + [math.nan], [math.inf] + [1.0] * 31, [1.0] * 16, [1.0] * 7]
    rows += [(-1 - i, v, 1, None) for i, v in enumerate(odd[:5])] + [(2000 + i, v, 1, None) for i, v in enumerate(odd[5:])]
    found = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute_codes(rows)


def test_no_usable_vectors_give_no_codes(spark):
    frame = spark.createDataFrame([(1, None, 1, "x")], VECTORS)
    assert compress_vectors(frame).columns == compress_vectors(frame.where("false")).columns
    assert compress_vectors(frame).count() == 0


TEXTS = [
    None, "", " ", "a", "Plain words, then more.\nA new line  with  spaces \t and tabs.", "café crème ① été 日本語 text", "é" * 50,
    "an emoji 😀 in the middle 😀😀", "<s> </s> <|endoftext|> <unk>", "holds ▁ this mark", "x" * 3000, " leading", "trailing  ", "=" * 777,
    "Жизнь и судьба", "it's we'll 12345 3.14", "\x00\x01 control", "words " * 2000, "  no-break   wide", "same same same", "same same same",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")


@functools.cache
def tokenizers() -> tuple:
    a_json, b_model = read_vocabularies()
    a = Tokenizer.from_str(a_json)
    a.encode_special_tokens = True
    return a, token_bytes(a_json), sentencepiece.SentencePieceProcessor(model_proto=b_model)


def brute_alignment(text: str | None) -> tuple[list[int], list[int], list[tuple[list[int], list[int]]]]:
    """Groups of ids from the bytes of all tokens of the whole text at once."""
    a, a_bytes, b = tokenizers()
    if not text:
        return [], [], []
    in_a = [(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
    names = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    in_b = [(i, bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (in_a, in_b)):
        return [], [], []
    ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (in_a, in_b)]
    groups = [([], []) for _ in ends[0] & ends[1]]
    for side, tokens in enumerate((in_a, in_b)):
        at = group = 0
        for i, token in tokens:
            groups[group][side].append(i)
            at += len(token)
            group += at in ends[0] and at in ends[1]
    return [i for i, _ in in_a], [i for i, _ in in_b], groups


@pytest.mark.parametrize("common_links", [0, 30, 200_000])
def test_alignment_equals_brute_force(docs, common_links):
    expected = {i: brute_alignment(text) for i, text in enumerate(TEXTS)}
    links = {i: [(a[-1], b[-1]) for a, b in groups] for i, (_, _, groups) in expected.items()}
    count = Counter(link for found in links.values() for link in found)
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    rows = []
    for i, (a, b, groups) in expected.items():
        named = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(count[link] == highest[link[1]] for link in links[i])
        digest = hashlib.sha256(named.encode()).hexdigest() if named else ""
        rows.append((i, len(a), len(b), len(groups), len(groups), best, sum(count[link] for link in links[i]), digest))
    assert sorted(map(tuple, alignment_report(docs, common_links=common_links).collect())) == rows


def test_words_align_as_in_whole_texts():
    """Random mixes of tokens and marks, cut into words or not."""
    rng, aligner = random.Random(3), Aligner(*read_vocabularies())
    parts = [" ", "  ", "\n", "a", "the", " of", "é", "ß", "日", "①", "😀", ".", "'s", "12", "\t", "_", "-", " x"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    for text, found in zip(texts, aligner.texts(texts), strict=True):
        a, b, groups = brute_alignment(text)
        named = "".join(f"{','.join(map(str, x))}|{','.join(map(str, y))};" for x, y in groups)
        assert (found or (0, 0, 0, ""))[:4] == (len(a), len(b), len(groups), named)


def test_packing_holds_every_token_once(docs):
    tokenizer = tokenizers()[0]
    expected = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(TEXTS)}
    pieces = pack_documents(docs.repartition(3)).collect()
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) and p.doc_tokens == len(expected[p.doc_id]) and 4 * p.length == len(p.ids)
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found == expected
    sequences = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) <= 1024


def test_packing_leaves_little_padding():
    rng, packer = random.Random(1), Packer(1024)
    lengths = [rng.randint(1, 3000) for _ in range(2000)]
    sequences = [s for i, n in enumerate(lengths) for s in packer.add(i, np.zeros(n, np.uint32))] + list(packer.rest())
    sizes = [sum(len(piece[2]) for piece in s) for s in sequences]
    padded = sum(size if size & (size - 1) == 0 else 1024 for size in sizes)
    assert sum(sizes) == sum(lengths) and padded < 1.01 * sum(lengths)
    assert all(sum(length for length, _ in cut_lengths(n, 1024)) == n for n in range(1024))


def test_one_character_a_million_times_is_packed(spark):
    frame = spark.createDataFrame([(1, "=" * 1_000_000), (2, " " * 1_000_000 + "x")], "doc_id long, text string")
    assert pack_documents(frame).groupBy("doc_id").count().count() == 2


def test_empty_tables(docs):
    nothing = docs.where("false")
    assert pack_documents(nothing).count() == 0 and alignment_report(nothing).count() == 0
