"""Daily rental price prediction: model training, registration and serving."""
