"""Train, save, apply and explain the attrition models."""
