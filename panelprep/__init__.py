"""Panel analytics and record cleaning as Spark DataFrame jobs.

``panelprep.plans`` holds the batch jobs, ``panelprep.streaming`` the streaming
jobs, ``panelprep.operators`` and ``panelprep.functions`` the reusable pieces
they are made of, and ``panelprep.sources`` the readers and writers.
"""
