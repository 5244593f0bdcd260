"""End-to-end jobs that read from input paths, write their results and return them as a DataFrame.

Output folders must not already exist unless the job resumes from them. Only catalog tables are ever overwritten.
"""
