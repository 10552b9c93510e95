"""Rule-based headline tone in [−1, 1], computed with Spark expressions only.

The method follows the published rules of Hutto and Gilbert (ICWSM 2014):
word valences from a lexicon, degree words that raise or lower the next
valences, negation of the three words before, emphasis of upper-case words
in mixed-case text, "but" shifting weight to what follows, exclamation and
question marks, and the normalisation ``s / sqrt(s² + 15)``.  Each headline
is scored on its own row (higher-order functions over its tokens), so the
scoring never shuffles; the lexicon travels inside the plan as a map literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Word valences on the scale −4..4: a compact finance- and news-oriented
# lexicon of this library's own; pass ``lexicon=`` to use a larger one.
LEXICON: dict[str, float] = {
    "gain": 2.0, "gains": 2.0, "gained": 2.0, "rise": 1.4, "rises": 1.4, "rising": 1.4,
    "rose": 1.4, "rally": 2.1, "rallies": 2.1, "soar": 2.6, "soars": 2.6, "soared": 2.6,
    "surge": 2.2, "surges": 2.2, "jump": 1.6, "jumps": 1.6, "boost": 1.9, "boosts": 1.9,
    "beat": 1.6, "beats": 1.6, "upgrade": 1.9, "upgrades": 1.9, "upgraded": 1.9,
    "rebound": 1.6, "rebounds": 1.6, "recovery": 1.8, "recover": 1.6, "growth": 1.9,
    "grow": 1.6, "profit": 1.9, "profits": 1.9, "record": 1.1, "strong": 2.2, "stronger": 2.2,
    "win": 2.8, "wins": 2.8, "won": 2.7, "bullish": 2.4, "bull": 1.5, "optimism": 2.3,
    "optimistic": 2.3, "confidence": 2.0, "confident": 2.2, "success": 2.7, "successful": 2.8,
    "positive": 2.6, "good": 1.9, "great": 3.1, "best": 3.2, "better": 1.9, "excellent": 3.2,
    "improve": 1.9, "improved": 2.0, "improves": 1.9, "steady": 1.1, "stable": 1.2,
    "support": 1.7, "approve": 1.9, "approved": 1.8, "approval": 2.0, "launch": 0.8,
    "breakthrough": 2.5, "boom": 2.0, "high": 0.6, "higher": 0.9, "top": 0.8, "opportunity": 1.8,
    "innovative": 2.0, "secure": 1.4, "safe": 1.9, "love": 3.2, "like": 1.5, "happy": 2.7,
    "fresh": 1.3, "upbeat": 2.0, "welcome": 2.0, "benefit": 2.0, "benefits": 2.0,
    "loss": -1.9, "losses": -1.9, "lose": -1.8, "loses": -1.8, "lost": -1.3, "fall": -1.3,
    "falls": -1.3, "fell": -1.3, "drop": -1.1, "drops": -1.1, "dropped": -1.1, "decline": -1.4,
    "declines": -1.4, "plunge": -2.3, "plunges": -2.3, "plunged": -2.3, "crash": -2.7,
    "crashes": -2.7, "slump": -1.9, "slumps": -1.9, "selloff": -1.9, "tumble": -1.9,
    "tumbles": -1.9, "sink": -1.4, "sinks": -1.4, "miss": -1.3, "misses": -1.3,
    "downgrade": -1.9, "downgrades": -1.9, "downgraded": -1.9, "weak": -1.9, "weaker": -1.9,
    "bearish": -2.2, "bear": -1.2, "fear": -2.2, "fears": -2.2, "panic": -2.7, "risk": -1.1,
    "risks": -1.1, "risky": -1.4, "lawsuit": -1.8, "fraud": -3.0, "scam": -2.9, "hack": -2.0,
    "hacked": -2.3, "ban": -2.0, "banned": -2.1, "fine": 0.8, "fined": -1.8, "probe": -1.2,
    "warning": -1.6, "warns": -1.6, "concern": -1.3, "concerns": -1.3, "worry": -1.9,
    "worries": -1.9, "crisis": -3.0, "default": -1.8, "bankrupt": -2.9, "bankruptcy": -2.9,
    "layoffs": -2.0, "cut": -1.1, "cuts": -1.1, "bad": -2.5, "worse": -2.1, "worst": -3.1,
    "poor": -2.1, "negative": -2.7, "fail": -2.5, "fails": -2.5, "failed": -2.3,
    "failure": -2.6, "volatile": -1.2, "volatility": -0.9, "uncertain": -1.3,
    "uncertainty": -1.4, "turmoil": -2.2, "collapse": -2.8, "low": -1.0, "lower": -0.9,
    "slow": -0.8, "slowdown": -1.5, "recession": -2.4, "inflation": -0.8, "debt": -1.2,
    "stupid": -2.4, "idiot": -2.3, "hate": -2.7, "angry": -2.3, "sad": -2.1, "terrible": -2.9,
    "awful": -2.9, "mixed": -0.3, "flat": -0.4, "against": -0.6, "despite": -0.3,
}

# Degree words: they raise (+) or lower (−) the size of the valence that follows.
BOOST_UP = ["absolutely", "very", "extremely", "highly", "hugely", "incredibly", "most",
            "much", "really", "so", "strongly", "sharply", "significantly", "totally",
            "especially", "exceptionally", "deeply", "greatly", "more", "super"]
BOOST_DOWN = ["barely", "hardly", "slightly", "somewhat", "marginally", "partly", "little",
              "less", "scarcely", "occasionally", "kind", "sort"]

# Words that negate the valences of the three words after them.
NEGATIONS = ["not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "without",
             "cannot", "isn't", "aren't", "wasn't", "weren't", "don't", "doesn't", "didn't",
             "won't", "wouldn't", "can't", "couldn't", "shouldn't", "hasn't", "haven't",
             "hadn't", "ain't", "nope", "rarely", "seldom"]

# Constants of the published method.
BOOST_STEP = 0.293          # size change from one degree word
CAPS_STEP = 0.733           # emphasis of an upper-case word in mixed-case text
NEGATION_FACTOR = -0.74     # scale of a negated valence
DECAY = [1.0, 0.95, 0.9]    # weight of a degree word 1, 2 and 3 words back
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MAX = 0.18, 0.96
NORMALISER = 15.0

EDGE_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _map_literal(entries: dict[str, float]) -> Column:
    keys = list(entries)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(float(entries[k])) for k in keys]))


def score_sentiment(df: DataFrame, text_col: str = "headline", out_col: str = "sentiment",
                    lexicon: dict[str, float] | None = None) -> DataFrame:
    """Add ``out_col``: the tone of ``text_col`` in [−1, 1].

    0 when no lexicon word occurs; null for null or blank text.  Per-token
    arrays (valence, degree step, upper case, negation) are staged as columns
    so that each is computed once per row, and the word rules combine them as
    sums and products.
    """
    lex = _map_literal(lexicon or LEXICON)
    boost = _map_literal({**{w: BOOST_STEP for w in BOOST_UP}, **{w: -BOOST_STEP for w in BOOST_DOWN}})
    negations = F.array(*[F.lit(w) for w in NEGATIONS])
    text = F.col(text_col)

    staged = (df
              .withColumn("_s_text", F.trim(text))
              .withColumn("_s_words", F.filter(
                  F.transform(F.split("_s_text", r"\s+"),
                              lambda w: F.regexp_replace(w, EDGE_PUNCTUATION, "")),
                  lambda w: w != ""))
              .withColumn("_s_lower", F.transform("_s_words", lambda w: F.lower(w)))
              .withColumn("_s_caps", F.transform(
                  "_s_words", lambda w: ((F.upper(w) == w) & (F.lower(w) != w)).cast("double")))
              .withColumn("_s_base", F.transform(
                  "_s_lower", lambda w: F.coalesce(F.try_element_at(lex, w), F.lit(0.0))))
              .withColumn("_s_step", F.transform(
                  "_s_lower", lambda w: F.coalesce(F.try_element_at(boost, w), F.lit(0.0))))
              .withColumn("_s_neg", F.transform(
                  "_s_lower", lambda w: F.array_contains(negations, w) | w.endswith("n't")))
              .withColumn("_s_mixed", F.when(
                  (F.aggregate("_s_caps", F.lit(0.0), lambda a, x: a + x) > 0)
                  & (F.aggregate("_s_caps", F.lit(0.0), lambda a, x: a + x) < F.size("_s_words")),
                  F.lit(1.0)).otherwise(F.lit(0.0)))
              .withColumn("_s_but", F.array_position("_s_lower", "but") - 1))

    mixed, but_at = F.col("_s_mixed"), F.col("_s_but")

    def valence(base: Column, i: Column) -> Column:
        sign = F.signum(base)
        v = base + sign * CAPS_STEP * mixed * F.get(F.col("_s_caps"), i)
        factor = F.lit(1.0)
        for k, decay in enumerate(DECAY, start=1):
            step = F.coalesce(F.get(F.col("_s_step"), i - k), F.lit(0.0))
            caps = F.coalesce(F.get(F.col("_s_caps"), i - k), F.lit(0.0))
            v = v + sign * (step + F.signum(step) * CAPS_STEP * mixed * caps) * decay
            negated = F.coalesce(F.get(F.col("_s_neg"), i - k), F.lit(False))
            factor = factor * F.when(negated, NEGATION_FACTOR).otherwise(1.0)
        position = (F.when((but_at >= 0) & (i < but_at), BUT_BEFORE)
                    .when((but_at >= 0) & (i > but_at), BUT_AFTER).otherwise(1.0))
        return F.when(base != 0, v * factor * position).otherwise(0.0)

    total = F.aggregate(F.transform("_s_base", valence), F.lit(0.0), lambda acc, x: acc + x)
    trimmed = F.col("_s_text")
    bangs = F.least(F.length(trimmed) - F.length(F.regexp_replace(trimmed, "!", "")),
                    F.lit(EXCLAMATION_MAX))
    questions = F.length(trimmed) - F.length(F.regexp_replace(trimmed, r"\?", ""))
    emphasis = bangs * EXCLAMATION_STEP + (
        F.when(questions > 3, QUESTION_MAX).when(questions > 1, questions * QUESTION_STEP)
        .otherwise(0.0))
    scored = staged.withColumn("_s_total", total).withColumn("_s_emph", emphasis)
    t, e = F.col("_s_total"), F.col("_s_emph")
    shifted = F.when(t > 0, t + e).when(t < 0, t - e).otherwise(0.0)
    compound = F.least(F.greatest(shifted / F.sqrt(shifted * shifted + NORMALISER), F.lit(-1.0)),
                       F.lit(1.0))
    # A filter on a plain column would move below the staged arrays and compute them
    # again for every word; it can't pass a generated one.
    score = F.explode(F.array(F.when(text.isNotNull() & (text != ""), compound)))
    kept = [c for c in df.columns if c != out_col]
    return scored.select(*kept, score.alias(out_col))
