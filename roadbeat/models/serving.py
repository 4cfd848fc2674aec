"""Champion/challenger promotion of the deployed delay model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadbeat.models.delay import LABEL, DelayModel
from roadbeat.models.fitting import rmse


def promote_if_better(
    challenger: DelayModel, model_path: str, holdout_df: DataFrame
) -> bool:
    """Save ``challenger`` to ``model_path`` only if its holdout RMSE is strictly lower than the deployed model's."""
    champion = DelayModel.load(holdout_df.sparkSession, model_path)
    scored_df = challenger.score(champion.score(holdout_df, "served"), "challenger")
    is_better = bool(
        scored_df.agg(rmse("challenger", LABEL) < rmse("served", LABEL)).first()[0]
    )
    if is_better:
        challenger.save(holdout_df.sparkSession, model_path)
    return is_better
