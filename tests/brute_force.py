"""Brute-force reference implementations of the models and of CSV parsing and validation."""

from codecs import BOM_UTF8
from itertools import count, takewhile

import numpy as np

from parcelval.schema import REQUIRED_COLUMNS


def descend(
    x: np.ndarray, y: np.ndarray, epochs: int = 3000, learning_rate: float = 0.003
) -> np.ndarray:
    """Run gradient descent from zero weights and return the weights after each epoch.

    ``x`` must be standardized, with a leading column of ones for the intercept.
    """
    weights = np.zeros((epochs + 1, x.shape[1]))
    for epoch in range(epochs):
        residuals = x @ weights[epoch] - y
        weights[epoch + 1] = weights[epoch] - learning_rate * (
            2 * residuals[:, None] * x
        ).mean(axis=0)
    return weights[1:]


def predict_tree(x, y, x_new, depth: int, min_leaf: int = 10) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return predictions for ``x_new``."""
    best_gain, best_split = 0.0, None
    left_sizes = np.arange(1, len(y))
    for feature in range(x.shape[1] if depth and len(y) >= 2 * min_leaf else 0):
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        left_sums = np.cumsum(y[order] - y.mean())[:-1]
        is_valid = (
            (np.diff(values) > 0)
            & (left_sizes >= min_leaf)
            & (len(y) - left_sizes >= min_leaf)
        )
        gains = is_valid * (
            left_sums**2 / left_sizes + left_sums**2 / (len(y) - left_sizes)
        )
        if gains.max() > best_gain:
            idx = gains.argmax()
            best_gain = gains[idx]
            best_split = (feature, values[idx : idx + 2].mean())
    predictions = np.full(len(x_new), y.mean())
    if best_split:
        feature, threshold = best_split
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            new_mask = compare(x_new[:, feature], threshold)
            predictions[new_mask] = predict_tree(
                x[train_mask], y[train_mask], x_new[new_mask], depth - 1, min_leaf
            )
    return predictions


def predict_forest(x, y, x_new, depth: int = 6, trees: int = 400) -> np.ndarray:
    resamples = np.random.default_rng(0).integers(len(y), size=(trees, len(y)))
    return np.mean(
        [predict_tree(x[rows], y[rows], x_new, depth) for rows in resamples], axis=0
    )


def predict_from_nodes(nodes: dict[tuple[int, int], dict], features: dict) -> float:
    """Return the mean leaf value across trees for one plot. ``nodes`` is keyed by (tree, node)."""
    leaf_values = []
    for tree in takewhile(lambda tree: (tree, 1) in nodes, count()):
        node = nodes[tree, 1]
        while node["feature"]:
            node = nodes[
                tree, 2 * node["node"] + (features[node["feature"]] > node["threshold"])
            ]
        leaf_values.append(node["mean_label"])
    return float(np.mean(leaf_values))


def compute_regression_metrics(
    actual: np.ndarray, predicted: np.ndarray
) -> dict[str, float]:
    residuals = actual - predicted
    mse = float(residuals @ residuals / len(residuals))
    r2 = 1 - mse / actual.var() if np.ptp(actual) else 0
    return {
        "mae": float(abs(residuals).mean()),
        "mse": mse,
        "rmse": mse**0.5,
        "r2": float(r2),
    }


def parse_csv_records(
    content: bytes, cr_ends_line: bool = True
) -> tuple[list, int | None]:
    """Parse CSV byte by byte and return the records and the offset of any unclosed quote."""
    records = []
    fields = []
    field = bytearray()
    state = "line"
    quote_offset = None
    content += b"\n"
    for offset in range(3 * content.startswith(BOM_UTF8), len(content)):
        byte = content[offset : offset + 1]
        ends_line = content.startswith(
            (b"\n", b"\r" if cr_ends_line else b"\r\n"), offset
        )
        if byte == b'"' and state in ("line", "field"):
            state, quote_offset = "quoted", offset
        elif byte == b'"' and state == "quoted":
            state = "closed"
        elif state == "quoted" or (byte == b'"' and state == "closed"):
            field += byte
            state = "quoted"
        elif byte == b"," or (ends_line and state != "line"):
            fields.append(field.decode())
            field, state = bytearray(), "field"
            if ends_line:
                records.append(fields)
                fields, state = [], "line"
        elif not ends_line:
            field += byte
            state = "text"
    return records, quote_offset if state == "quoted" else None


def validate_delivery(content: bytes) -> tuple[str, int | None, int]:
    """Return the validation status, the error's byte offset and the accepted record count."""
    try:
        content.decode()
    except UnicodeDecodeError as error:
        return "invalid_utf8", error.start, 0
    records, unclosed_quote_offset = parse_csv_records(content)
    if unclosed_quote_offset is not None:
        return "unclosed_quote", unclosed_quote_offset, 0
    if not records or set(REQUIRED_COLUMNS) - set(records[0]):
        return "missing_columns", None, 0
    if max(map(len, records)) > len(records[0]):
        return "malformed", None, 0
    return "ok", None, len(records) - 1
