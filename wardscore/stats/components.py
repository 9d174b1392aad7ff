"""Principal component analysis (PCA) of the standardized scores."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardscore.schemas import DOUBLE, SCORES, TEXT, schema_of
from wardscore.sources.tables import create_local_dataframe
from wardscore.stats.moments import Moments, linear_combination


@dataclass(frozen=True)
class PCAResult:
    """The ``hospitals`` with no missing scores, plus ``pc1``, ``pc2``, ..., and one ``loadings`` row per component."""

    hospitals: DataFrame
    loadings: DataFrame


def principal_components(
    scores: DataFrame, n_components: int = 3, columns: Sequence[str] = SCORES
) -> PCAResult:
    """Run PCA on the correlation matrix, orienting each eigenvector so that its largest-magnitude entry is positive.

    Both tables are empty if any score is constant or at most ``n_components`` hospitals have complete scores.
    """
    spark = scores.sparkSession
    pc_cols = [f"pc{number}" for number in range(1, n_components + 1)]
    schema = schema_of(
        component=TEXT, variance_share=DOUBLE, **dict.fromkeys(columns, DOUBLE)
    )
    complete_df = scores.dropna(subset=list(columns))
    moments = Moments.of(complete_df, columns)
    if moments.count <= n_components or not moments.varies.all():
        null_pcs = dict.fromkeys(pc_cols, lit(None).cast(DOUBLE))
        return PCAResult(
            complete_df.filter(lit(False)).withColumns(null_pcs),
            create_local_dataframe(spark, [], schema),
        )

    covariance = moments.scatter / (moments.count - 1)
    std_devs = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(std_devs, std_devs)
    )

    projections, loadings = {}, []
    for name, index in zip(
        pc_cols, np.argsort(-eigenvalues)[:n_components], strict=True
    ):
        eigenvector = eigenvectors[:, index] * np.sign(
            max(eigenvectors[:, index], key=abs)
        )
        weights = eigenvector / std_devs
        projections[name] = linear_combination(
            columns, weights, -weights @ moments.means
        )
        loadings.append((name, eigenvalues[index] / len(columns), *eigenvector))
    return PCAResult(
        complete_df.withColumns(projections),
        create_local_dataframe(spark, loadings, schema),
    )
