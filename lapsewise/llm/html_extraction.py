"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words score positive and tags negative, and a single pass finds the token span with the highest sum. A word's score
is the probability that words in its context are content; a tag's score is the log of that probability for its type.
The probabilities are estimated from labelled pages, i.e. those that wrap their main text in a known element.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline

from lapsewise.llm.batches import Fields, Texts, map_texts
from lapsewise.llm.html_tokens import Token, tokenize_html
from lapsewise.schemas import require_columns

CONTENT_TAGS = ("article", "main")
# Words in the best span with a content probability below this are treated as inline boilerplate, such as ads.
MIN_WORD_PROBABILITY = 0.05

# Prior probability that a token is content, by feature, falling back to the generic "word" or "tag" entry.
PRIORS = {
    "word": 0.9,
    "word link": 0.3,
    "word furniture": 0.001,
    "tag": 0.8,
    "tag inline": 0.9,
    "tag div": 0.2,
    "tag furniture": 0.1,
    "tag article": 0.001,
    "tag main": 0.001,
}
# Weight of the prior, as a pseudo-count of pages.
PRIOR_WEIGHT = 1


@dataclass(frozen=True)
class ExtractionModel:
    """Learned content probability per feature. Unseen features fall back to their prior."""

    probabilities: Mapping[str, float] = field(default_factory=dict)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a `text` column with the main content of the full `html`, preserving all rows and columns.

        Character references are decoded, whitespace within a block is collapsed to one space, and blocks are trimmed
        and joined with newlines. Ties between spans go to the first. Null or empty pages, and pages without
        content, yield an empty string. Unclosed elements extend to the end of their parent.
        """
        require_columns(pages, ["html"])
        probabilities = dict(self.probabilities)

        def extract_batch(htmls: Texts) -> Fields:
            return {
                "text": pa.array(
                    [
                        _extract_main_text(
                            list(tokenize_html(page.decode())), probabilities
                        )
                        for page in htmls
                    ]
                )
            }

        return pages.withColumn(
            "text", map_texts(extract_batch, "text string", "html")["text"]
        )


def weight(feature: str, probabilities: Mapping[str, float]) -> float:
    """Return the feature's score: positive for words and negative for tags."""
    probability = probabilities.get(feature) or _get_prior(feature)
    return probability if feature.startswith("word") else math.log(probability)


def _extract_main_text(
    tokens: Sequence[Token], probabilities: Mapping[str, float]
) -> str:
    weights = {
        feature: weight(feature, probabilities)
        for feature in {token.feature for token in tokens}
    }
    blocks = [[]]
    for token in tokens[
        find_max_subarray([weights[token.feature] * token.size for token in tokens])
    ]:
        if token.ends_block:
            blocks.append([])
        elif token.text and (
            weights[token.feature] >= MIN_WORD_PROBABILITY
            or token.feature == "word link"
        ):
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm; empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = current_sum
    return best_slice


def fit_extraction_model(
    pages: DataFrame, content_tags: Sequence[str] = CONTENT_TAGS
) -> ExtractionModel:
    """Fit the model on pages that have words inside one of the `content_tags`; other pages are ignored.

    Each page contributes one observation per feature, the share of its occurrences inside the content, so long
    pages do not dominate. There are fewer than 100 features to collect. Without labelled pages the priors apply.
    """
    require_columns(pages, ["html"])
    shares_type = pa.list_(pa.struct({"feature": pa.string(), "share": pa.float64()}))

    def compute_content_shares(page: bytes) -> list[tuple[str, float]]:
        total_counts = Counter()
        content_counts = Counter()
        for token in tokenize_html(page.decode(), content_tags):
            size = token.size
            total_counts[token.feature] += size
            content_counts[token.feature] += size * token.marked
        if not any(
            size
            for feature, size in content_counts.items()
            if feature.startswith("word")
        ):
            return []
        return [
            (feature, content_counts[feature] / size)
            for feature, size in total_counts.items()
            if size
        ]

    page_shares = map_texts(
        lambda htmls: {
            "votes": pa.array(map(compute_content_shares, htmls), shares_type)
        },
        "votes array<struct<feature: string, share: double>>",
        "html",
    )
    totals = (
        pages.select(inline(page_shares["votes"]))
        .groupBy("feature")
        .agg(F.sum("share"), count("*"))
        .collect()
    )
    return ExtractionModel(
        {
            feature: (share_sum + PRIOR_WEIGHT * _get_prior(feature))
            / (n_pages + PRIOR_WEIGHT)
            for feature, share_sum, n_pages in totals
        }
    )


def _get_prior(feature: str) -> float:
    return PRIORS.get(feature) or PRIORS[feature.split()[0]]
