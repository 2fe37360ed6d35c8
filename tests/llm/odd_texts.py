"""Texts made up for the tests: empty, null, repeated, very long, odd blanks."""

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards box".split()


def prose(seed: int, words: int) -> str:
    state, out = seed * 7919 + 17, []
    for i in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[state >> 16 & 7] + ("\n" if i % 11 == 10 else ""))
    return " ".join(out)


def odd_rows() -> list[tuple]:
    texts = [prose(i, 3 + 13 * (i % 17)) for i in range(60)]
    texts += [None, "", " ", "\n\n", "a  b \n c", "été ñandú 東京 🙂 x", prose(5, 4000), texts[3], texts[3], texts[4] + " end"]
    rows = [(i, t, "en", f"src{i % 3}", None) for i, t in enumerate(texts)]
    return [*rows, (3, texts[3], "en", "src0", None), (3, "another text for a repeated id", None, None, 30), (None, "no id", "en", "src1", 5)]
