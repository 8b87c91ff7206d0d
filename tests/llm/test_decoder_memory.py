"""Test peak memory usage when decoding a batch. The obfuscated text is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from gridrisk.llm.deobfuscation import ORDER, SYMBOLS, Decoder


def test_peak_memory_does_not_scale_with_batch_size():
    decoder = Decoder(np.ones(SYMBOLS**ORDER, np.float32))
    text = "some pl4in w o r d s, looking harmless " * 100
    single_result = decoder(pa.array([text]))

    def measure_peak_memory(batch_size: int) -> int:
        tracemalloc.start()
        try:
            assert decoder(pa.array([text] * batch_size)) == single_result * batch_size
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(280) < 1.5 * measure_peak_memory(70)
