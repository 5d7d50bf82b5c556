import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pricetide.llm import alignment, encoders

BPE = encoders.tokenizer_path("byte_bpe_50k.json")
MODEL = encoders.tokenizer_path("piece_bpe_32k.model")
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def plain_alignment(texts):
    """The same rows from the vocabularies' own libraries, one text and one link at a time."""
    first, second = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    first.encode_special_tokens = True
    values = [encoders.token_bytes(encoders.read_vocabulary(f)) for f in (BPE, MODEL)]
    groups_of, documents = [], Counter()
    for _, text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if any(b"".join(v[i] for i in own) != f" {text}".encode() for v, own in zip(values, ids)):
            ids = [[], []]
        ends = [np.cumsum([len(v[i]) for i in own]).tolist() for v, own in zip(values, ids)]
        groups, at = [], [0, 0]
        places = [{end: k + 1 for k, end in enumerate(e)} for e in ends]
        for cut in sorted(places[0].keys() & places[1].keys()):
            upto = [p[cut] for p in places]
            groups.append([own[x:y] for own, x, y in zip(ids, at, upto)])
            at = upto
        groups_of.append((ids, groups))
        documents.update({(a, b) for own, other in groups for a in own for b in other})
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for (i, _), (ids, groups) in zip(texts, groups_of):
        links = [(a, b) for own, other in groups for a in own for b in other]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(documents[link] == highest[link[0]] for link in links)
        yield i, len(ids[0]), len(ids[1]), len(groups), len(links), best, sum(documents[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else ""


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_groups_and_links_one_by_one(request, which):
    frame = request.getfixturevalue(which)
    found = alignment.align_tokens(frame.repartition(3), BPE, MODEL)
    assert found.columns == COLUMNS
    want = plain_alignment([(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_no_documents(docs):
    assert alignment.align_tokens(docs.where("false"), BPE, MODEL).count() == 0


def test_division_finds_every_shared_cut():
    draw = np.random.default_rng(1)
    for n in [1, 2, 3, 10, 200, 3000]:
        for share in (0.02, 0.3, 0.9):
            ends = [np.union1d(np.flatnonzero(draw.random(n) < share), [n]) for _ in range(2)]
            groups = alignment.shared_groups(*ends, *(np.array([0, len(e)]) for e in ends))
            shared = np.intersect1d(*ends)
            assert ends[0][groups[1] - 1].tolist() == ends[1][groups[3] - 1].tolist() == shared.tolist()
            assert groups[0].tolist() == [0, *groups[1][:-1]] and groups[2].tolist() == [0, *groups[3][:-1]]


def test_a_group_with_very_many_links_counts_each():
    a, b = np.arange(600) % 7, np.arange(500) % 5
    of, pairs, times = alignment._links(a, b, np.array([[0], [600], [0], [500]]), np.array([3]))
    want = Counter((int(x), int(y)) for x in a for y in b)
    assert set(of) == {3} and {(int(p >> alignment.ID_BITS), int(p & (1 << alignment.ID_BITS) - 1)): int(n) for p, n in zip(pairs, times)} == want
