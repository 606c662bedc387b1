import os
import time

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratelens.llm.bpe import TOKENIZER, Encoder, decode_documents, encode_documents, load_vocabulary
from ratelens.llm.token_counts import Transducer, count_batch, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
VOCABULARY, LIBRARY = load_vocabulary(PATH), Tokenizer.from_file(PATH)
ENCODER, TRANSDUCER = Encoder(VOCABULARY), Transducer(VOCABULARY)
PIECES = st.sampled_from(["a", "th", "e", "ing", " ", "  ", "\n", "\t", "'s", "'", "é", "ß", "日本", "1", "23", "!", "...", "\x1c", "\x85", "\xa0",
                          "<|endoftext|>", "<|endof", "🙂", "====", "--", "The", "\x00", "ñ", "²", "aaaa"])
DOCS = "doc_id long, text string, token_ids int"


def tokens_of(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(st.one_of(st.text(max_size=60), st.lists(PIECES, max_size=25).map("".join)))
def test_tokens_and_counts_equal_the_library(text):
    assert ENCODER.encode(text).tolist() == tokens_of(text)
    assert count_batch(TRANSDUCER, pa.array([text])).tolist() == [len(tokens_of(text))]


def test_a_long_word_takes_time_in_proportion():
    began = time.process_time()
    assert len(ENCODER.encode("abcdefghij" * 40_000)) == len(tokens_of("abcdefghij" * 40_000))
    assert time.process_time() - began < 10


def test_round_trip_and_counts_of_whole_documents(spark):
    texts = [None, "", " ", "The cat's hat", "naïve 東京 🙂", "x" * 50000, "thing and other words " * 20000, "<|endoftext|>a"]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 0) for i, t in enumerate(texts)], DOCS)
    for row in decode_documents(encode_documents(docs, VOCABULARY), VOCABULARY).collect():
        assert row["token_ids"] == tokens_of(row["text"]) and row["decoded"] == (row["text"] or "")
    for row in count_tokens(docs, VOCABULARY).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert row["n_tokens"] == len(tokens_of(row["text"]))
    assert encode_documents(docs.limit(0), VOCABULARY).count() == 0
