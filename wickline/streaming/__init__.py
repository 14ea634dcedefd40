"""Live jobs on Structured Streaming.

Every job takes a session, the folder of the input tables, ``out_dir`` and a ``Pace``. Started again with the same
``out_dir``, a job resumes where it stopped. It returns its table when the stream ends.
"""
