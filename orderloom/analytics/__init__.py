"""Reports built on the staging models. `folder` points to a warehouse or to typed input batches."""
