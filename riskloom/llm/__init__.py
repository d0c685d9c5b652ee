"""Operations that prepare text for language-model training.

Every operator takes and returns DataFrames.  Those that run Python do so in
Arrow functions on the executors, so the package must be importable there
(``--py-files`` or ``PYTHONPATH``).  Nothing outside this subpackage imports it.
"""
