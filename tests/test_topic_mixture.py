import random

import numpy as np

from starledger.operators import topics
from starledger.session import create_local_df
from tests.support import explain_plan


def test_topic_inference_uses_arrow_batches_and_matches_mllib(spark):
    rng = random.Random(3)
    lengths = [1, 2, 9, 40, 700] * 20
    rows = [
        (str(n), "V", [f"w{rng.randrange(60) + 40 * (n % 3)}" for _ in range(k)])
        for n, k in enumerate(lengths)
    ]
    reviews_df = create_local_df(
        spark, rows, "user_id string, asin string, terms array<string>"
    )
    model = topics.fit_topics(
        reviews_df, topics.TopicSettings(topics=4, iterations=4, subsampling_rate=0.5)
    )
    distribution_df = model.distribution(reviews_df)
    assert "ArrowEvalPython" in explain_plan(distribution_df)
    mllib_df = model._lda.transform(model.vocabulary.count_vectorize(reviews_df))
    expected = dict(mllib_df.select("user_id", "topicDistribution").collect())
    actual = dict(distribution_df.select("user_id", "topic_mixture").collect())
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        [v.toArray() for v in expected.values()],
        atol=1e-7,
    )
