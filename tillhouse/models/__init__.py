"""Customer and product models.

Predictive models take a ``cutoff`` date. They are trained only on sales before the cutoff and
evaluated on sales after it.
"""
