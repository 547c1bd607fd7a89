"""Token alignment against a pair by pair comparison of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece as spm
from tokenizers import Tokenizer

from pluvio.llm import alignment, queries

SCHEMA = "doc_id long, text string, pair string"  # `pair` clashes with a column of the index


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts with odd white space, markers, symbols and many repeats."""
    rng = random.Random(8)
    words = ["the", "Straße", "naïve", "don't", "2024", "漢字", "🙂", "{\r\n}", "a\tb", "###", "<|endoftext|>", "<0x41>", "xyzzy", " ", "\x1c", "."]
    seps = [" ", " ", " ", "\n", "  ", "\n\n  ", "\t", " \r\n"]
    made = ["".join(rng.choice(words) + rng.choice(seps) for _ in range(rng.randrange(1, 90))) for _ in range(120)]
    return [None, "", " ", "\n", "one", "a ▁ mark", " lead", *made, made[0], "the " * 30000]


def tokens(texts):
    a = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = spm.SentencePieceProcessor(model_file=queries.tokenizer_file(queries.PIECE_FILE))
    decoder = alignment._byte_level_decoder()
    for text in texts:
        one = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        two = b.encode(text, num_threads=1) if text else []
        left = [bytes(decoder[ord(c)] for c in a.id_to_token(i)) for i in one]
        pieces = [b.id_to_piece(i) for i in two]
        right = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(two, pieces)]
        same = b"".join(left) == b"".join(right) == f" {text}".encode()
        yield (list(zip(one, left)), list(zip(two, right))) if same else ([], [])


def test_alignment_matches_whole_texts(spark, texts):
    expected, total = [], Counter()
    for a, b in tokens(texts):
        links, groups, i, j, at_a, at_b, from_a, from_b = [], [], 0, 0, 0, 0, 0, 0
        while i < len(a):
            end_a, end_b = at_a + len(a[i][1]), at_b + len(b[j][1])
            links.append((a[i][0], b[j][0]))
            if end_a <= end_b:
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups.append("|".join(",".join(str(x) for x, _ in part) for part in (a[from_a:i], b[from_b:j])))
                from_a, from_b = i, j
        expected.append((len(a), len(b), len(groups), links, ";".join(groups)))
        total.update(links)
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    index = alignment.build_index(docs, queries.tokenizer_file(queries.BYTE_LEVEL_FILE), queries.tokenizer_file(queries.PIECE_FILE))
    found = {r.doc_id: r for r in alignment.score_documents(index).collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, n_groups, links, groups) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, n_groups, len(links), groups), repr(texts[i])
        assert r.count_sum == sum(total[x] for x in links)
        assert r.n_best == sum(total[x] == most[x[1]] for x in links)
    pairs = {(r.a, r.b): (r.n_docs, r.n_links) for r in alignment.pair_scores(index).collect()}
    assert pairs == {x: (sum(x in set(links) for *_, links, _ in expected), n) for x, n in total.items()}


def test_no_documents(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (queries.BYTE_LEVEL_FILE, queries.PIECE_FILE)]
    index = alignment.build_index(spark.createDataFrame([], SCHEMA), *files)
    assert alignment.score_documents(index).count() == 0
