"""Token counts of made-up texts that hold the mark which the library writes for spaces."""

import os
import random

import sentencepiece

from brewchain.llm.token_counts import PieceCounter


def test_counts_equal_the_library():
    processor = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(3)
    texts = ["load ▁▁▁ 5%", "▁", " ▁ ", None, ""] + ["".join(draw.choice(["▁", " ", "the", "a", "load", "é", "5%", "\n"]) for _ in range(12)) for _ in range(2000)]
    assert PieceCounter(processor).count(texts) == [len(processor.encode(text or "")) for text in texts]
