"""Token alignment against a plain version that compares the byte ranges of all tokens."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from meterflow.llm import alignment

from .test_corpus import made_up_texts

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE))


def token_ranges(text: str) -> list[list[tuple[int, int, int]]] | None:
    """``id, start, end`` of the tokens of both tokenizers; None if one of them alters the text."""
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        spelled = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}

    def of_piece(i: int) -> bytes:
        byte = re.fullmatch("<0x(..)>", second.id_to_piece(i))
        return bytes.fromhex(byte[1]) if byte else second.id_to_piece(i).replace("▁", " ").encode()

    sides = []
    for ids, spell in ((first.encode(" " + text, add_special_tokens=False).ids, spelled.get), (second.encode(text), of_piece)):
        if b"".join(map(spell, ids)) != (" " + text).encode():
            return None
        ends = [sum(len(spell(i)) for i in ids[:k + 1]) for k in range(len(ids))]
        sides.append(list(zip(ids, [0, *ends], ends)))
    return sides


def expected(texts: list[str | None]) -> list[tuple]:
    sides = [text and token_ranges(text) for text in texts]
    links = [[(a, b) for a, low, high in s[0] for b, start, end in s[1] if low < end and start < high] if s else []
             for s in sides]
    counts = Counter(link for row in links for link in row)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = []
    for s, row in zip(sides, links):
        if not s:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        cuts = sorted({end for *_, end in s[0]} & {end for *_, end in s[1]})
        groups = ["|".join(",".join(str(i) for i, low, high in side if start <= low and high <= end) for side in s)
                  for start, end in zip([0, *cuts], cuts)]
        rows.append((len(s[0]), len(s[1]), len(groups), len(row), sum(counts[x] == best[x[1]] for x in row),
                     sum(counts[x] for x in row), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows


# Texts with a mark that stands for a space, a special token's name, odd spaces and rare characters.
ODD = ["a▁b", "one<|endoftext|>two <s>", "  two  spaces\n\n and\ttabs ", "ﬁne 🏳️‍🌈 日本語 naïve x", "\x00\x1c", " "]


@pytest.mark.parametrize("shipped_pairs", [1 << 19, 40])
def test_tokens_line_up_as_their_bytes_do(spark, shipped_pairs):
    """With few shipped pairs most counts come from the join."""
    texts = made_up_texts(6) + ODD
    table = spark.createDataFrame([(7, t, "clash") for t in texts], "doc_id int, text string, pairs string").repartition(3)
    got = alignment.align_tokens(table, FIRST, SECOND, shipped_pairs)
    assert sorted(map(tuple, got.drop("doc_id").collect())) == sorted(expected(texts))
    assert {r.doc_id for r in got.collect()} == {7}


def test_no_texts_give_no_rows(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), FIRST, SECOND).collect() == []
