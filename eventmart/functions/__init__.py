"""Column expressions shared by the jobs: dates, casts, archive file names, JSON checks."""

from eventmart.functions.expressions import *
