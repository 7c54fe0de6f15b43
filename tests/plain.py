"""Plain Python reference implementations used to verify the library's results."""

import json
import math
import string
import unicodedata
from functools import cache, cached_property
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow.parquet as pq


def words(text):
    def is_valid_char(char):
        is_control = unicodedata.category(char) in ("Cc", "Cf") and char not in "\t\n\r"
        return not is_control and char != "\ufffd"

    def is_cjk_or_punctuation(char):
        is_cjk = unicodedata.name(char, "").startswith(
            ("CJK UNIFIED", "CJK COMPATIBILITY IDEO")
        )
        return (
            is_cjk or char in string.punctuation or unicodedata.category(char)[0] == "P"
        )

    decomposed = unicodedata.normalize("NFD", "".join(filter(is_valid_char, text)))
    lowercased = "".join(
        c.lower() for c in decomposed if unicodedata.category(c) != "Mn"
    )
    return "".join(
        f" {c} " if is_cjk_or_punctuation(c) else c for c in lowercased
    ).split()


def word_pieces(word, vocab):
    token_ids, start = [], 0
    while start < len(word) <= 100:
        ends = range(len(word), start, -1)
        candidates = (("##" if start else "") + word[start:end] for end in ends)
        token = next(
            (candidate for candidate in candidates if candidate in vocab), None
        )
        if token is None:
            break
        token_ids.append(vocab[token])
        start += len(token) - (2 if start else 0)
    return token_ids if start == len(word) else [vocab["[UNK]"]]


def parse_csv(text):
    """Parse two-column CSV into records, or return None if it is malformed."""
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        if not fields and text.startswith(("\n", "\r\n"), pos):
            pos = text.index("\n", pos) + 1
            continue
        chars = []
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None
                chars.append(text[pos])
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            while pos < len(text) and text[pos] not in ",\r\n":
                chars.append(text[pos])
                pos += 1
        fields.append("".join(chars))
        if text.startswith(",", pos):
            pos += 1
        elif (pos == len(text) or text.startswith(("\n", "\r\n"), pos)) and len(
            fields
        ) == 2:
            records.append(fields)
            fields = []
        else:
            return None
    return records


def file_text(content):
    return content.decode("utf-8", "replace").removeprefix("\ufeff")


def file_records(content):
    """Return the CSV records without the optional header, or None if the file is malformed."""
    records = parse_csv(file_text(content))
    return records[1:] if records and records[0] == ["label", "text"] else records


def request_texts(content_type, body):
    """Extract the texts from a request body, or return an empty list if it is rejected."""
    if content_type == "text/csv":
        return [text for _, text in parse_csv(body or "") or []]
    parsed = parse_strict_json(body) if content_type == "application/json" else None
    texts = parsed if isinstance(parsed, list) else [parsed]
    return texts if all(isinstance(text, str) for text in texts) else []


def parse_strict_json(text, allow_nan=False):
    def parse_constant(name):
        if allow_nan and name == "NaN":
            return math.nan
        raise ValueError(name)

    try:
        return json.loads(text or "", parse_constant=parse_constant)
    except ValueError:
        return None


def get_nested(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def reported_accuracy(body):
    report = parse_strict_json(body, allow_nan=True)
    value = get_nested(report, "binary_classification_metrics", "accuracy", "value")
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def decode_object_key(key):
    return unquote_to_bytes(key.replace("+", " ")).decode("utf-8", "replace")


def parse_s3_notifications(payload):
    records = get_nested(parse_strict_json(payload), "Records")
    for pos, record in enumerate(records if isinstance(records, list) else []):
        bucket = get_nested(record, "s3", "bucket", "name")
        key = get_nested(record, "s3", "object", "key")
        if isinstance(bucket, str) and isinstance(key, str):
            yield pos, bucket, decode_object_key(key)


def compute_metrics(labels, margins):
    labels = np.array(labels)
    margins = np.array(margins)
    tn, fp, fn, tp = np.bincount(2 * labels + (margins > 0), minlength=4).tolist()
    return {
        **{"tn": tn, "fp": fp, "fn": fn, "tp": tp},
        "loss": float(np.logaddexp(0, margins * (1 - 2 * labels)).mean()),
        "accuracy": (tn + tp) / len(labels),
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
        "f1": 2 * tp / max(2 * tp + fp + fn, 1),
        "roc_auc": (
            (tp / (tp + fn) + tn / (tn + fp)) / 2 if tp + fn and tn + fp else None
        ),
    }


def counts_at_thresholds(labels, margins):
    """Return ``(threshold, false positives, true positives)`` per distinct margin, descending."""
    labels, margins = np.array(labels), np.array(margins)
    return [
        (
            t,
            int((margins[labels == 0] >= t).sum()),
            int((margins[labels == 1] >= t).sum()),
        )
        for t in sorted(set(margins.tolist()), reverse=True)
    ]


def compute_curves(labels, margins):
    """Compute a report's ROC and precision-recall curves. Both classes must be present."""
    counts = [(0, 0)] + [
        (fp, tp) for _, fp, tp in counts_at_thresholds(labels, margins)
    ]
    negatives, positives = counts[-1]
    deltas = [(b[0] - a[0], b[1] - a[1]) for a, b in zip(counts, counts[1:])] + [None]
    roc = [
        point for i, point in enumerate(counts) if i < 2 or deltas[i - 1] != deltas[i]
    ]
    pr = counts[[tp for _, tp in counts].index(positives) : 0 : -1]
    return {
        "false_positive_rates": [fp / negatives for fp, _ in roc],
        "true_positive_rates": [tp / positives for _, tp in roc],
        "precisions": [tp / (tp + fp) for fp, tp in pr] + [1.0],
        "recalls": [tp / positives for _, tp in pr] + [0.0],
    }


def is_near_roc_curve(estimates, labels, margins, tol=0.005):
    """Check that TPRs on a uniform FPR grid rise to 1 and stay within ``tol`` of the ROC curve."""
    counts = np.array(
        [(0, 0)] + [point[1:] for point in counts_at_thresholds(labels, margins)]
    )
    fpr, tpr = (counts / counts[-1]).T
    within_tolerance = [
        tpr[fpr <= x - tol].max(initial=0) - tol <= y <= tpr[fpr <= x + tol].max() + tol
        for x, y in zip(np.linspace(0, 1, len(estimates)), estimates)
    ]
    return (
        all(within_tolerance) and estimates == sorted(estimates) and estimates[-1] == 1
    )


def pairwise_auc(labels, margins):
    labels = np.array(labels)
    margins = np.array(margins)
    return float(
        (np.sign(margins[labels == 1, None] - margins[labels == 0]) + 1).mean() / 2
    )


def fit_logistic_regression(features, targets):
    """Fit unregularised logistic regression and return coefficients (bias last) and mean loss."""
    design = np.column_stack([features, np.ones(len(features))])
    theta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ theta))
        theta -= np.linalg.solve(
            (design.T * p * (1 - p)) @ design, design.T @ (p - targets)
        )
    margins = design @ theta
    return theta, float((np.logaddexp(0, margins) - targets * margins).mean())


def run_adam(batches, learning_rates):
    """Train a two-logit head from zero with Adam and gradient clipping; return each step's head."""
    theta = m = v = np.zeros((2, batches[0][0].shape[1] + 1))
    heads = []
    for t, ((vectors, labels), lr) in enumerate(zip(batches, learning_rates), start=1):
        design = np.column_stack([vectors, np.ones(len(vectors))])
        exp_logits = np.exp(design @ theta.T)
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(2)[labels]
        gradient = errors.T @ design / max(len(labels), 1)
        gradient /= max(1, np.linalg.norm(gradient))
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        theta = theta - lr * m / (1 - 0.9**t) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        heads.append({"weights": theta[:, :-1].tolist(), "bias": theta[:, -1].tolist()})
    return heads


def svm_objective(weights, bias, vectors, labels):
    hinge = np.maximum(0, 1 - (2 * labels - 1) * (vectors @ weights + bias))
    return float(np.dot(weights, weights) / 2 + hinge.sum())


def compute_margins(head, vectors):
    outputs = vectors @ np.array(head["weights"]).T + head["bias"]
    return (
        outputs[..., 1] - outputs[..., 0] if len(head["bias"]) == 2 else outputs[..., 0]
    )


def dense(module, inputs):
    return inputs @ np.transpose(module["weights"]) + module["bias"]


def cls_hidden_state(embeddings, modules):
    """Run a two-layer transformer on token embeddings and return the [CLS] hidden state."""

    def layer_norm(module, states):
        std = np.sqrt(states.var(axis=1, keepdims=True) + 1e-12)
        normalised = (states - states.mean(axis=1, keepdims=True)) / std
        return normalised * module["weights"][0] + module["bias"]

    x = layer_norm(
        modules["input_norm"],
        embeddings + modules["positions"]["weights"][: len(embeddings)],
    )
    for prefix in ("layer1.", "layer2."):
        layer = {name.removeprefix(prefix): module for name, module in modules.items()}
        qkv = (dense(layer[name], x) for name in ("query", "key", "value"))
        head_outputs = []
        for query, key, value in zip(
            *(np.hsplit(m, range(16, x.shape[1], 16)) for m in qkv)
        ):
            exp_scores = np.exp(query @ key.T / math.sqrt(key.shape[1]))
            head_outputs.append(
                exp_scores @ value / exp_scores.sum(axis=1, keepdims=True)
            )
        h = layer_norm(
            layer["attention_norm"], x + dense(layer["merge"], np.hstack(head_outputs))
        )
        z = dense(layer["expand"], h)
        gelu = z * (1 + np.vectorize(math.erf)(z / math.sqrt(2))) / 2
        x = layer_norm(layer["output_norm"], h + dense(layer["reduce"], gelu))
    return x[0]


class Tables:
    """Load a data directory's Parquet tables as lists of dicts and apply the frozen encoder."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cache
    def __getitem__(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def by(self, name, key):
        return {row[key]: row for row in self[name]}

    @cached_property
    def ids(self):
        return {row["token"]: row["token_id"] for row in self["wordpieces"]}

    @cached_property
    def embeddings(self):
        return {
            row["token_id"]: np.array(row["embedding"]) for row in self["wordpieces"]
        }

    @cached_property
    def heads(self):
        return self.by("model_heads", "model_name")

    @cache
    def pieces(self, text):
        return [
            token_id for word in words(text) for token_id in word_pieces(word, self.ids)
        ]

    def encoding(self, text):
        return [self.ids["[CLS]"], *self.pieces(text)[:510], self.ids["[SEP]"]]

    @cache
    def vector(self, text):
        return np.mean(
            [self.embeddings[token_id] for token_id in self.encoding(text)], axis=0
        )

    def margin(self, model_name, text):
        return float(compute_margins(self.heads[model_name], self.vector(text)))

    def scores(self, model_name, text):
        head = self.heads[model_name]
        if head["family"] == "classifier":
            return (
                np.array(head["weights"]) @ self.vector(text) + head["bias"]
            ).tolist()
        slope, intercept = head["sigmoid"]
        positive_prob = 1 / (
            1 + math.exp(slope * self.margin(model_name, text) + intercept)
        )
        return [1 - positive_prob, positive_prob]

    def texts(self):
        return {
            r["review_id"]: r["text"] for r in self["reviews"] if r["text"] is not None
        }

    def labelled(self, split):
        valid_rows = (
            r for r in self["reviews"] if r["text"] is not None and r["label"] in (0, 1)
        )
        return sorted(
            (r for r in valid_rows if r["split"] == split), key=lambda r: r["review_id"]
        )

    def examples(self, split):
        rows = self.labelled(split)
        vectors = np.array([self.vector(row["text"]) for row in rows])
        return vectors, np.array([row["label"] for row in rows])

    def input_files(self):
        return [
            f for f in self["batch_files"] if f["object_key"].startswith("batch/input/")
        ]

    def serving(self, group, as_of=None):
        approved = [
            version
            for version in self["model_versions"]
            if version["model_group"] == group and version["status"] == "Approved"
            if as_of is None or version["created_at"] <= as_of
        ]
        return max(
            approved, key=lambda v: (v["created_at"], v["version"]), default=None
        )
