"""Bit filters held as bytes."""

import numpy as np

from refinery.llm.sketches import has_bits, set_bits


def test_set_bits_equal_a_plain_array_of_flags():
    rng = np.random.default_rng(3)
    flags, bits = np.zeros(4096, dtype=bool), np.zeros(512, dtype=np.uint8)
    for n in (0, 1, 500):
        cells = rng.integers(0, 4096, n)
        flags[cells] = True
        set_bits(bits, cells)
    assert (np.packbits(flags) == bits).all()
    assert (has_bits(bits, np.arange(4096)) == flags).all()
