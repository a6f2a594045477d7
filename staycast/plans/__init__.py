"""Pipeline jobs that compose operators into stages and write the results to a workspace.

A job takes a *run key*, such as its scheduled date. Rerunning with the same key resumes from the first incomplete
stage; a new key starts a new run.
"""
