"""Cheap, noisy labeling functions (voters) that flag text as toxic or clean."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexmill.llm.stems import strength
from lexmill.llm.words import TokenizedTexts, split_letter_words

CLEAN, TOXIC = 0, 1


@dataclass(frozen=True)
class LexiconVoter:
    """A voter that fires when a text's lexicon match strength exceeds the `above` threshold.

    Each entry is a lowercase word, or a prefix followed by "*".
    """

    name: str
    entries: Sequence[str]
    leaning: int = TOXIC
    above: float = 0

    def fires(self, texts: pa.Array, tokens: TokenizedTexts) -> np.ndarray:
        """Return a boolean vote for each text. `tokens` is the tokenized form of `texts`."""
        if not self.entries:
            return np.zeros(len(texts), bool)
        patterns = (
            rf"\Q{e[:-1]}\E" if e.endswith("*") else rf"\Q{e}\E$" for e in self.entries
        )
        in_lexicon = _matches(tokens.vocabulary, f"^(?:{'|'.join(patterns)})")
        match_counts = np.diff(
            np.searchsorted(np.flatnonzero(in_lexicon[tokens.ids]), tokens.offsets)
        )
        return strength(match_counts, tokens.lengths()) > self.above


@dataclass(frozen=True)
class RegexVoter:
    """A voter that fires when an RE2 regular expression matches anywhere in the text."""

    name: str
    expression: str
    leaning: int = TOXIC

    def fires(self, texts: pa.Array, tokens: TokenizedTexts) -> np.ndarray:
        """Return a boolean vote for each text."""
        return _matches(texts, self.expression)


Voter = LexiconVoter | RegexVoter

# Common insults, profanity and hostile phrases in four languages, plus indicators of clean text.
DEFAULT_VOTERS = (
    LexiconVoter(
        "stupidity", "idiot* moron* stupid* imbecil* cretin* dumb dumbass".split()
    ),
    LexiconVoter(
        "contempt", "loser losers pathetic worthless useless trash garbage".split()
    ),
    LexiconVoter(
        "disgust", "disgusting scum scumbag* filth filthy vile vermin repulsive".split()
    ),
    LexiconVoter(
        "ridicule", "clown clowns fool fools freak freaks jerk jerks creep".split()
    ),
    LexiconVoter(
        "swearing", "fuck* shit shitty bullshit asshole* bastard* bitch*".split()
    ),
    LexiconVoter(
        "german_insults", "arschloch dummkopf trottel abschaum versager scheiß*".split()
    ),
    LexiconVoter(
        "french_insults", "connard* connasse* salope* abruti* crétin* imbécile*".split()
    ),
    LexiconVoter(
        "spanish_insults", "gilipollas pendej* cabrón imbécil estúpid* mierda".split()
    ),
    RegexVoter(
        "name_calling",
        r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?"
        r"(?:idiot|moron|loser|fool|clown|stupid|pathetic|worthless|disgusting)",
    ),
    RegexVoter(
        "dismissal",
        r"(?i)\b(?:shut up|go to hell|get lost|nobody (?:likes|wants) you)\b",
    ),
    RegexVoter(
        "threat", r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself)\b"
    ),
    RegexVoter(
        "masked_swearing", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[i1]d1[o0]t)"
    ),
    RegexVoter("shouting", r"\b[A-Z]{3,} [A-Z]{3,}!{3,}"),
    LexiconVoter(
        "courtesy", "please thanks thank grateful appreciat* danke merci".split(), CLEAN
    ),
    RegexVoter(
        "legal_notice", r"(?i)all rights reserved|licensed under|privacy policy", CLEAN
    ),
)


def compute_vote_masks(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return a bitmask for each text, with bit v set if voter v fires."""
    tokens = split_letter_words(texts)
    masks = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        masks |= voter.fires(texts, tokens).astype(np.int64) << bit
    return masks


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
