"""Reference implementations of the fold sizes and features of the model matrices."""

import math

import numpy as np
import pandas as pd

from splitline.course import SPLIT_COLUMNS, get_columns_through_split
from tests.support import numeric


def expected_fold_sizes(n_rows):
    n_test = math.ceil(n_rows / 5)
    n_validation = math.ceil((n_rows - n_test) / 4)
    sizes = {
        "test": n_test,
        "validation": n_validation,
        "train": n_rows - n_test - n_validation,
    }
    return {fold: size for fold, size in sizes.items() if size}


def expected_features(pdf, edition_columns, last_split, correct_skew):
    def scale_column(name):
        values = pdf[name].to_numpy(float)
        if correct_skew and abs(numeric.skewness(values)) > 0.1:
            values = numeric.yeo_johnson(values, numeric.fit_yeo_johnson_power(values))
        if name in SPLIT_COLUMNS:
            q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
            return ((values - median) / (q3 - q1 or 1)).astype(float)
        return ((values - values.mean()) / (values.std() or 1)).astype(float)

    indicators = pd.get_dummies(
        pdf[["age_cat", "gender", "runner_type"]], dtype=float
    ).drop(columns="gender_M")
    edition_features = pd.DataFrame(
        {name: scale_column(name) for name in edition_columns}, pdf.index
    )
    return edition_features.join(indicators).assign(
        **{name: scale_column(name) for name in get_columns_through_split(last_split)}
    )
