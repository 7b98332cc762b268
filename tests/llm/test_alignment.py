"""Token alignment against both tokenizers, link by link."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedwright.llm.alignment import aligned_documents, byte_of_sign, vocabulary_links
from feedwright.llm.tokens import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def tokens(texts):
    """(id, start, end) of both tokenizers' tokens in each text; none if they don't spell it."""
    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    signs = byte_of_sign()
    for text in texts:
        whole, both = f" {text}".encode(), []
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelt_a = [bytes(signs[c] for c in byte_level.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        spelt_b = [bytes([int(t[3:5], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in zip(b, names)]
        for ids, spelt in ((a, spelt_a), (b, spelt_b)):
            at, found = 0, []
            for i, x in zip(ids, spelt):
                found.append((i, at, at + len(x)))
                at += len(x)
            both.append(found)
        fits = bool(text) and b"".join(spelt_a) == whole == b"".join(spelt_b)
        yield both if fits else [[], []]


def test_links_match_overlapping_bytes(spark, documents):
    rng = random.Random(2)
    signs = [*"abcdeé ", "  ", "the ", "ing", "\n", "\t", "中", "😀", "12", "</s>", "<|endoftext|>", "don't", "."]
    texts = [None, "", " ", "  ", "a ", "one▁two", "▁", "same text", "same text", "no-space" * 300, "x　y\u0085z", "\x00"]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(150)]
    found = [(a, b, [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]) for a, b in tokens(texts)]
    counts = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = []
    for k, (a, b, links) in enumerate(found):
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = []
        for low, high in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        best = sum(counts[link] == most[link[1]] for link in links)
        expected.append((k, len(a), len(b), len(groups), len(links), best, sum(counts[link] for link in links), digest))
    docs = documents(texts)
    assert sorted(map(tuple, aligned_documents(docs, *FILES).collect())) == expected
    links = {(r.a, r.b): (r["count"], r.best) for r in vocabulary_links(docs, *FILES).collect()}
    assert links == {link: (n, n == most[link[1]]) for link, n in counts.items()}
    assert aligned_documents(documents([]), *FILES).count() == 0
