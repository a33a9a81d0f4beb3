"""Token alignment against the two tokenizer libraries and a walk over the bytes."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from paymart.llm import alignment
from paymart.llm.bpe import read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "The quick brown fox, doesn't it?", " two  spaces \n\n and\ttabs ", "naïve café 中文 \U0001f600\U0001f600 ½", None, "", " ", "<|endoftext|> <s> </s> <0x41> <unk>",
    "The quick brown fox, doesn't it?", "a" * 5000, "▁ is kept as a space by one side only", "word " * 30000, "\x00\x01", "1234567890 " * 3,
]


def tokens(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(id, end) of both sides, from the texts that the libraries decode single tokens to."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    size = {rank: len(token) for token, rank in read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).items()}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    sides, whole = [], b""
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        whole += bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
        sides.append((i, len(whole)))
    if not text or whole != b" " + text.encode():
        return [], []
    end, other = 0, []
    for i in a.encode(" " + text, add_special_tokens=False).ids:
        end += size[i]
        other.append((i, end))
    return other, sides


def model() -> bytes:
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_links_groups_and_frequencies(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    aligned = {r.row.doc_id: r.out for r in alignment.align_tokens(docs, ranks, model()).collect()}
    described = alignment.describe_groups(docs.select("doc_id", "text"), ranks, model()).select("row.doc_id", "out.*")
    found = {r.doc_id: r for r in alignment.with_link_frequencies(described).collect()}
    want, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = tokens(text or "")
        ends = [dict((end, token) for token, end in side) for side in (a, b)]
        links = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
        groups, start = [], 0
        for stop in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(t) for t, e in side if start < e <= stop) for side in (a, b)))
            start = stop
        counts.update(links)
        want[i] = a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for i, (a, b, links, digest) in want.items():
        out, row = aligned[i], found[i]
        assert out.a_ids == [t for t, _ in a] and out.b_ids == [t for t, _ in b]
        assert [(out.a_ids[x], out.b_ids[y]) for x, y in zip(out.a_last, out.b_last, strict=True)] == links
        assert (row.n_a, row.n_b, row.n_links, row.groups_sha256) == (len(a), len(b), len(links), digest)
        assert (row.n_best, row.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    assert want[0][2] and not want[3][0] and not want[9][0]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    described = alignment.describe_groups(docs, {bytes([i]): i for i in range(256)}, model()).select("row.doc_id", "out.*")
    assert alignment.with_link_frequencies(described).collect() == []
