"""Reference byte-level tokenizer from the `tokenizers` library, and a Hypothesis strategy for edge-case text."""

from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm.byte_bpe import DEFAULT_TOKENIZER
from adtally.llm.runtime import read_tokenizer_file

TOKENIZER_DEFINITION = read_tokenizer_file(DEFAULT_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
REFERENCE_TOKENIZER.encode_special_tokens = True
FRAGMENTS = [
    *"   \n\n\t\r\x1c\x85\xa0  　.,'_s7éß日🙂…",
    "the",
    "'ll",
    "ing",
    " word",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=60
).map("".join)


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
