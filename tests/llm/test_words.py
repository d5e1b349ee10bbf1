"""Tests for word boundaries and hashes, using bytes.split as the reference."""

from hypothesis import given
from hypothesis import strategies as st

from tillwright.llm.words import word_bounds, word_hashes

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"aaaaaaa",
    b"\x00",
    b"\x08",
    b"\x0e",
    b"\xff",
    b" ",
    b"\t",
    b"\x0b",
    b"\r\n",
]


@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=80).map(b"".join))
def test_hashes_are_equal_iff_words_are_equal(text):
    repeated_text = text + b"\n" + text
    starts, ends = word_bounds(repeated_text)
    words = repeated_text.split()
    hashes = word_hashes(repeated_text, starts, ends).tolist()
    assert [repeated_text[start:end] for start, end in zip(starts, ends)] == words
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_word_hash_depends_on_every_byte():
    words = [
        bytes(prefix_len) + b"x" + bytes(suffix_len)
        for prefix_len in range(30)
        for suffix_len in range(30)
    ]
    text = b" ".join(words)
    assert len(set(word_hashes(text, *word_bounds(text)).tolist())) == len(words)


def test_empty_text_has_no_words():
    assert not len(word_hashes(b"", *word_bounds(b"")))
