"""Graph ranking and non-negative matrix factorisation on Spark DataFrames."""

from rankfactor.model import Model
from rankfactor.operators.evaluation import evaluate_model
from rankfactor.operators.graph import valid_edges, weighted_edges
from rankfactor.operators.nmf import fit_least_squares, nmf
from rankfactor.operators.pagerank import pagerank
from rankfactor.operators.propagation import propagate

__all__ = [
    "Model",
    "evaluate_model",
    "fit_least_squares",
    "nmf",
    "pagerank",
    "propagate",
    "valid_edges",
    "weighted_edges",
]
