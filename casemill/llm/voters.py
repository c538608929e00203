"""Cheap, noisy labelling functions (voters) for toxicity: word lists, stems and regexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemill.llm import batches
from casemill.llm.lexicon_mining import STEM_WILDCARD, LexiconTerm, expand_terms

# Common English insults and swear words. A trailing asterisk is a suffix wildcard.
SEED_LEXICONS = {
    "insults": "dumb* idiot idiot* imbecile jerk loser losers moron moron* scum scumbag stupid",
    "contempt": "despicable disgusting filthy pathetic repulsive vile worthless",
    "profanity": "asshole* asshole bastard bitch bitch* bullshit fuck fuck* shit shitt*",
}

# Regular expressions for personal attacks, threats, obfuscated profanity and all-caps shouting.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: so| an?)? (?:fool|dumb|idiot|loser|stupid)",
    "hostility": r"(?i)\b(?:shut up|go to hell|kill yourself|i hate you|i will kill you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch)",
    "shouting": r"\b[A-Z]{4,}!{2,}",
}

HIGH_PRECISION_THRESHOLD = 0.9
LEXICONS_PER_KIND = 3
DENSE_SHARE = 0.01


class VoterPanel:
    """A set of voters based on seed lexicons, mined lexicons, regexes and term match counts."""

    def __init__(
        self, mined_terms: Sequence[LexiconTerm], patterns: Mapping[str, str] = PATTERNS
    ) -> None:
        lexicons = {
            name: words.encode().split() for name, words in SEED_LEXICONS.items()
        }
        lexicons["sure_cue"] = [
            term.text
            for term in mined_terms
            if term.precision >= HIGH_PRECISION_THRESHOLD
        ]
        for index, term in enumerate(mined_terms):
            tier = "sure" if term.precision >= HIGH_PRECISION_THRESHOLD else "likely"
            kind = "stems" if term.text.endswith(STEM_WILDCARD) else "words"
            lexicons.setdefault(
                f"{tier}_{kind}_{index % LEXICONS_PER_KIND}", []
            ).append(term.text)
        lexicons["any_cue"] = [term for terms in lexicons.values() for term in terms]

        masks = dict.fromkeys(lexicons["any_cue"], 0)
        for bit, terms in enumerate(lexicons.values()):
            masks.update({term: masks[term] | 1 << bit for term in terms})
        self._cues = pa.array(list(masks), pa.large_binary())
        self._masks = np.array([*masks.values(), 0], np.int64)
        self._lexicons = len(lexicons)
        self._patterns = list(patterns.values())
        self.names = [*lexicons, "several_cues", "dense_cues", *patterns]

    def votes(self, texts: pa.Array, words: batches.TokenizedTexts) -> np.ndarray:
        """Return a bitmask per text, with bit ``i`` set if voter ``i`` flags it as toxic."""
        terms, word_ids = expand_terms(words.vocabulary)
        term_masks = self._masks[
            pc.index_in(terms, self._cues).fill_null(len(self._cues)).to_numpy()
        ]
        word_masks = np.zeros(len(words.vocabulary), np.int64)
        np.bitwise_or.at(
            word_masks, word_ids[term_masks > 0], term_masks[term_masks > 0]
        )

        match_positions = np.flatnonzero(word_masks[words.codes])
        doc_indices = np.searchsorted(words.bounds, match_positions, side="right") - 1
        vote_masks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            vote_masks, doc_indices, word_masks[words.codes[match_positions]]
        )
        match_counts = np.bincount(doc_indices, minlength=len(texts))
        extra_votes = [
            match_counts > 1,
            match_counts > DENSE_SHARE * np.diff(words.bounds),
        ]
        for pattern in self._patterns:
            extra_votes.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        for bit, is_flagged in enumerate(extra_votes, self._lexicons):
            vote_masks |= is_flagged.astype(np.int64) << bit
        return vote_masks

    def matrix(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.names)) & 1
