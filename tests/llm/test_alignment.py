import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from skytrace.llm import alignment
from skytrace.llm.common import stored

SCHEMA = "doc_id long, text string, pairs string, n_a string"
FIGURES = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


@pytest.fixture(scope="module")
def spelled():
    """A function that gives the tokens of a text by both tokenizers, each as its id and its end byte."""
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def tokens(text):
        if not text:
            return [], []
        a, b, end = [], [], 0
        for number in plain.encode(" " + text, add_special_tokens=False).ids:
            end += len(plain.id_to_token(number))  # one character stands for each byte
            a.append((number, end))
        end = 0
        for number in pieces.encode(text):
            end += 1 if pieces.is_byte(number) else len(pieces.id_to_piece(number).replace("▁", " ").encode())
            b.append((number, end))
        return a, b

    return tokens


def expected(rows, spelled):
    texts, counts = [], Counter()
    for doc_id, text in rows:
        a, b = spelled(text)
        starts = [[0, *[end for _, end in side]] for side in (a, b)]
        links = [(x, y) for i, (x, end) in enumerate(a) for j, (y, other) in enumerate(b) if starts[0][i] < other and starts[1][j] < end]
        shared = sorted({end for _, end in a} & {end for _, end in b})
        groups, before = [], 0
        for cut in shared:
            groups.append("|".join(",".join(str(x) for x, end in side if before < end <= cut) for side in (a, b)))
            before = cut
        counts.update(links)
        texts.append((doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return sorted(
        (*text[:4], len(text[4]), sum(counts[x] == best[x[1]] for x in text[4]), sum(counts[x] for x in text[4]), text[5]) for text in texts
    )


@pytest.mark.parametrize("chunk_bytes", [1, 60, 4_000_000])
def test_matches_plain_comparison(spark, spelled, chunk_bytes):
    words = ["Hello", "tokenization", "naïve", "日本語", "🙂", "  ", "\n\n", "\t", "<|endoftext|>", "1234567", "</s>", "don't", "ﬁ"]
    rows = [(n, " ".join(words[n % 5 :: 1 + n % 4]) * (1 + n % 3)) for n in range(40)]
    rows += [(40, None), (41, ""), (42, "Hello"), (42, "Hello")]
    docs = spark.createDataFrame([(*row, "clashing", "clashing") for row in rows], SCHEMA)
    found = alignment.link_strengths(stored(alignment.align(docs, os.environ["TOKENIZER_DIR"], chunk_bytes), "alignment"))
    assert sorted(tuple(row[c] for c in FIGURES) for row in found.collect()) == expected(rows, spelled)


def test_texts_that_a_tokenizer_changes_have_no_tokens(spark):
    docs = spark.createDataFrame([(1, "a\x00b"), (2, "▁ reads as a space"), (3, "fine")], "doc_id long, text string")
    found = {row["doc_id"]: row for row in alignment.align(docs, os.environ["TOKENIZER_DIR"]).collect()}
    assert found[2]["n_a"] == found[2]["n_b"] == 0 and found[2]["groups"] == ""
    assert found[3]["n_groups"] > 0


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_strengths(stored(alignment.align(docs, os.environ["TOKENIZER_DIR"]), "alignment")).count() == 0


def test_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "word " * 2_000_000), (2, "word")], "doc_id long, text string")
    found = alignment.link_strengths(stored(alignment.align(docs, os.environ["TOKENIZER_DIR"]), "alignment")).drop("groups")
    assert {row["doc_id"]: row["n_groups"] for row in found.collect()}[1] >= 2_000_000
