import os
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE

from pricecast.llm import bpe as bpe_module
from pricecast.llm.bpe import WordBpe
from pricecast.llm.jobs import TOKENIZER_FILE
from pricecast.llm.merge_trie import MergeTable
from pricecast.sources.frames import create_small_df
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def assert_matches_reference_tokenizer(docs, rows, tokenizer_path):
    bpe = WordBpe(docs.sparkSession, tokenizer_path)
    reference = Tokenizer.from_file(str(tokenizer_path))
    encoded = docs.select("doc_id", bpe.encode(col("text")).alias("ids"))
    expected = [
        (n, reference.encode(text or "", add_special_tokens=False).ids)
        for n, text, *_ in rows
    ]
    assert_rows(
        encoded.withColumn("decoded", bpe.decode(col("ids"))),
        [
            (n, ids, reference.decode(ids, skip_special_tokens=False))
            for n, ids in expected
        ],
    )


@given(st.randoms(), st.lists(st.text("ab", min_size=1, max_size=20), max_size=20))
def test_trie_encoding_matches_reference_bpe(rng, words):
    tokens, merges = ["a", "b", "a$", "b$"], []
    for _ in range(25):
        pair = rng.choice([token for token in tokens if "$" not in token]), rng.choice(
            tokens
        )
        if "".join(pair) not in tokens and len("".join(pair)) < 20:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    reference = BPE(vocabulary, merges, end_of_word_suffix="$")
    expected = {
        word: [token.id for token in reference.tokenize(word)] for word in words
    }
    assert MergeTable(vocabulary, merges, "$").encode(words) == expected


def test_encode_and_decode_match_reference_tokenizer(spark, path, monkeypatch):
    monkeypatch.setattr(bpe_module, "TRIE_WORDS", 50)
    monkeypatch.setattr(bpe_module, "MAX_REMEMBERED_BYTES", 20_000)
    rng = random.Random(1)
    characters = [chr(n) for n in [*range(0x3100), *range(0x1F600, 0x1F650)]] + [
        *" \n'sA"
    ] * 900
    texts = ["".join(rng.choices(characters, k=60)) for _ in range(300)]
    texts += [generate_text(30, n) for n in range(300)]
    texts += [
        "It's we'LL'd x<|endoftext|>y <|startoftext|><|endoftext|> <|ENDOFTEXT|> a</w> 2024"
    ]
    assert_matches_reference_tokenizer(documents(spark, texts), enumerate(texts), path)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, path):
    assert_matches_reference_tokenizer(odd_docs, edge_case_rows(), path)
    assert_matches_reference_tokenizer(no_docs, [], path)


def test_decode_skips_null_and_unknown_ids(spark, path):
    ids_df = create_small_df(
        spark, zip([None, [], [None, 320, -1, 10**6, 49407]]), "ids array<int>"
    )
    decoded = ids_df.select(WordBpe(spark, path).decode(col("ids")))
    assert_rows(decoded, zip([None, "", "a</w> <|endoftext|>"]))


def test_rejects_tokenizer_that_preserves_whitespace(spark, path):
    with pytest.raises(ValueError, match="drops white space"):
        WordBpe(spark, path.with_name("byte_bpe_50k.json"))
