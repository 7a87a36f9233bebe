"""Factor model training.

``matrix`` profiles the ratings, ``placement`` partitions them into tiles of bounded size, and ``tiles`` distributes
the vectors to the tiles. The update rules are in ``descent``, ``sgd`` and ``least_squares``; ``loop`` runs any
of them with checkpointing and loss logging, and ``tuning`` selects their hyperparameters.
"""
