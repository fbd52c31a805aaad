"""creditlab: credit-scoring analytics on Spark DataFrames.

Load and validate application data, reduce late outcome reports to current labels, split rows
reproducibly, build feature vectors, train and tune logistic regression, decision trees and
random forests, evaluate deployed and freshly trained models, and project rows onto principal
axes. Every step is a Spark job that returns an ordinary DataFrame.
"""

__version__ = "0.1.0"
