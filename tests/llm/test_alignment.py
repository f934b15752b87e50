"""Token alignment against a plain version that encodes whole texts and cuts them at shared ends."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstream.llm import alignment
from tillstream.llm.tokens import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
# Made up for the tests: white space of all kinds, names of special tokens, bytes without a piece of their own.
TEXTS = [
    None, "", " ", "\n", "  ", "a", "The tokenizers disagree about unbelievable overlappings.", "tab\there\r\nand\r\n\r\nthere) \r",
    "f(x);\r\n\treturn;\r", "  leading and  double   spaces \n \n\n end  ", "naïve Übermäßig ñandú — “quotes” …", "① ﬁ   　 x    y",
    "<|endoftext|> <s> </s> <0x41> <unk>", "🙂🙂 👩‍👩‍👧 \x1c \x1f ! \x1c!", "日本語のテキスト と 漢字", "x" * 5000, "0123456789 " * 40, "▁ ▁▁ a▁b",
    "null \x00 byte", "it's, they're,'s m². m²3. 3.5 snake_case_ a.b.c (x) ét́é", "end.\r", "a\r\n\r\n b", "the the the The THE", "The tokenizers disagree about unbelievable overlappings.",
]


def plain_alignment(texts):
    a_tok = Tokenizer.from_file(FILES[0])
    a_tok.encode_special_tokens = True
    b_tok = SentencePieceProcessor(model_file=FILES[1])
    alphabet = alignment._byte_level_alphabet()
    rows = []
    for text in texts:
        rows.append(([], [], [], []))
        if not text:
            continue
        enc = a_tok.encode(" " + text, add_special_tokens=False)
        b = b_tok.encode(text)
        a_bytes = [bytes(alphabet[c] for c in a_tok.id_to_token(i)) for i in enc.ids]
        b_bytes = [bytes([int(b_tok.id_to_piece(i)[3:5], 16)]) if b_tok.is_byte(i)
                   else b_tok.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        groups, i, j, a_end, b_end = [([], [])], 0, 0, 0, 0
        while i < len(a_bytes) or j < len(b_bytes):
            if a_end <= b_end:
                groups[-1][0].append(enc.ids[i])
                a_end += len(a_bytes[i])
                i += 1
            else:
                groups[-1][1].append(b[j])
                b_end += len(b_bytes[j])
                j += 1
            if a_end == b_end:
                groups.append(([], []))
        groups.pop()
        rows[-1] = enc.ids, b, groups, [(x[-1], y[-1]) for x, y in groups]
    return rows


def spelled(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    signs = "ab eé's²_́\n\t\r.,<>|1ß日🙂  ) "
    return TEXTS + ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(400)]


def test_alignment_matches_plain_version(spark, texts):
    docs = spark.createDataFrame([(i // 2 if i else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int").repartition(4)
    aligned = alignment.align(docs, *FILES)
    counted = alignment.with_link_counts(aligned, *FILES)
    plain = plain_alignment(texts)
    assert sum(bool(p[0]) for p in plain) > 300
    links = Counter(x for p in plain for x in p[3])
    top = {}
    for (_, b), n in links.items():
        top[b] = max(n, top.get(b, 0))
    want = Counter((i // 2 if i else None, len(p[0]), len(p[1]), spelled(p[2]),
                    sum(links[x] == top[x[1]] for x in p[3]), sum(links[x] for x in p[3]))
                   for i, p in enumerate(plain))
    got = Counter(tuple(r) for r in counted.select("doc_id", "n_a", "n_b", "groups", "n_best", "count_sum").collect())
    assert got == want


def test_report_gives_one_row_per_document(spark, tmp_path):
    rows = [(3, "one text"), (1, None), (2, ""), (4, "one text"), (4, "one text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in alignment.alignment_report(spark, str(tmp_path)).collect())
    (_, _, groups, _), = plain_alignment(["one text"])
    digest = hashlib.sha256(spelled(groups).encode()).hexdigest()
    n = len(groups)
    assert got == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, ""),
                   *[(i, n, n, n, n, n, 3 * n, digest) for i in (3, 4, 4)]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.align(docs, *FILES), *FILES).count() == 0


def test_words_are_learnt_anew_when_the_memory_is_full(monkeypatch):
    one = alignment.aligner(*FILES)
    before = one.align(["the unbelievable tokenizers"])
    monkeypatch.setattr(alignment, "CACHE_BYTES", 0)
    assert [one.align([t]) for t in ("other words", "the unbelievable tokenizers")][1] == before
    assert len(one._known) == 3
