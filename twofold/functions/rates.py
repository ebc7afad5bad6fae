"""SQL expressions for metrics over the confusion counts ``tn``, ``fp``, ``fn`` and ``tp``.

Products use double precision because they overflow 64-bit integers even on modest inputs.
"""

from __future__ import annotations

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")
TOTAL_COUNT_SQL = "(tn + fp + fn + tp)"
CLASS_RATES = ("precision", "recall", "f1")

# The (true positive, false positive, false negative) columns when each class is treated as positive.
_CONFUSION_COUNTS_BY_CLASS = {0: ("tn", "fn", "fp"), 1: ("tp", "fp", "fn")}
_CONFUSION_DETERMINANT = "(double(tp) * tn - double(fp) * fn)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, or 0 where that is undefined."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def support(label: int) -> str:
    """Return SQL for the number of rows whose true class is ``label``."""
    true_pos, _, false_neg = _CONFUSION_COUNTS_BY_CLASS[label]
    return f"({true_pos} + {false_neg})"


def is_class_present(label: int) -> str:
    """Return a SQL predicate that is true if ``label`` occurs in the labels or predictions."""
    return f"({' + '.join(_CONFUSION_COUNTS_BY_CLASS[label])} > 0)"


def class_rate(metric: str, label: int) -> str:
    """Return SQL for precision, recall or F1 with ``label`` as the positive class."""
    true_pos, false_pos, false_neg = _CONFUSION_COUNTS_BY_CLASS[label]
    return {
        "precision": safe_divide(true_pos, f"{true_pos} + {false_pos}"),
        "recall": safe_divide(true_pos, f"{true_pos} + {false_neg}"),
        "f1": safe_divide(
            f"2 * {true_pos}", f"2 * {true_pos} + {false_pos} + {false_neg}"
        ),
    }[metric]


def macro_average(metric: str) -> str:
    """Return SQL for the unweighted mean of a metric over the classes present."""
    total = f"{class_rate(metric, 0)} + {class_rate(metric, 1)}"
    return safe_divide(total, f"int{is_class_present(0)} + int{is_class_present(1)}")


def weighted_average(metric: str) -> str:
    """Return SQL for the mean of a metric over both classes, weighted by support."""
    total = f"{class_rate(metric, 0)} * {support(0)} + {class_rate(metric, 1)} * {support(1)}"
    return safe_divide(total, TOTAL_COUNT_SQL)


LABEL_METRICS = {
    "accuracy": safe_divide("tn + tp", TOTAL_COUNT_SQL),
    **{metric: class_rate(metric, 1) for metric in CLASS_RATES},
    "balanced_acc": safe_divide(
        f"{class_rate('recall', 0)} + {class_rate('recall', 1)}",
        f"int({support(0)} > 0) + int({support(1)} > 0)",
    ),
    "mcc": safe_divide(
        _CONFUSION_DETERMINANT,
        "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
    ),
    "kappa": f"""try_divide(2 * {_CONFUSION_DETERMINANT},
                            double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))""",
}

COUNT_METRICS = {
    "n": TOTAL_COUNT_SQL,
    "n_positive": support(1),
    "n_negative": support(0),
    **{count: count for count in CONFUSION_COUNTS},
    **LABEL_METRICS,
    **{f"{metric}_macro": macro_average(metric) for metric in CLASS_RATES},
    **{f"{metric}_weighted": weighted_average(metric) for metric in CLASS_RATES},
    "jaccard": safe_divide("tp", "tp + fp + fn"),
}
